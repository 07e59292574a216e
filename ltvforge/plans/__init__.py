"""End-to-end jobs: read the input folder, run the operators, write outputs.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that store tables or
exports write them under :func:`ltvforge.session.store_dir` and return the
stored result read back.
"""
