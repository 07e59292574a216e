"""Customer lifetime value analytics on Spark.

The package turns a log of customer, site-visit, image-upload and order events
(or the equivalent normalized tables) into weekly activity, lifetime values,
rankings, nested customer documents and data-quality reports.  Every function
builds a lazy DataFrame plan; only the sinks in :mod:`ltvforge.sources.sinks`
and the jobs in :mod:`ltvforge.plans` trigger work.
"""

__all__ = ["session", "schemas"]
