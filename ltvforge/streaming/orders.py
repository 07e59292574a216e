"""Order revenue changes on a stream, with the last amount of every order as state.

An order is ``(customer, key)``.  Each micro-batch stores the last amount of
every order that it holds, below the query's checkpoint folder.  The previous
amount of an event is the one before it in the same micro-batch, or else the
last one stored by earlier micro-batches.  State has no expiry, so a revision
of any age finds its previous amount; it is one small row for each order and
micro-batch with events of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ltvforge.operators.changes import booked_delta
from ltvforge.sources import store
from ltvforge.streaming.common import DELTA_SCHEMA, clean_stream, start

LAST_AMOUNTS = "customer string, key string, amount decimal(18,2), batch_id long"


def start_order_deltas(
    spark: SparkSession, clean_sink: str, deltas_sink: str, checkpoint: str,
    trigger: str = "available_now", files_per_trigger: int | None = None,
):
    """Streams the revenue change of every clean ORDER event into ``deltas_sink``."""
    state = f"{checkpoint.rstrip('/')}/last_amounts"
    orders = clean_stream(spark, clean_sink, files_per_trigger).filter(F.col("type") == "ORDER").select(
        "seq", "customer", "key", "week_id", "is_new", "amount", "ts"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # The state is written before the deltas: if it is there, this micro-batch runs again after a stop.
        again = store.committed(spark, f"{state}/batch_id={batch_id}")
        if not again:
            last = batch.groupBy("customer", "key").agg(F.max_by("amount", "seq").alias("amount"))
            last.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        earlier = spark.read.schema(LAST_AMOUNTS).parquet(state).filter(F.col("batch_id") < batch_id)
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).unionByName(earlier, allowMissingColumns=True)
        arrival = Window.partitionBy("customer", "key").orderBy("batch_id", "seq")
        deltas = (
            rows.withColumn("delta", booked_delta(F.lag("amount").over(arrival)))
            .filter((F.col("batch_id") == batch_id) & (F.col("is_new") | (F.col("delta") != 0)))
            .withColumnRenamed("key", "order_id")
            .select(*DELTA_SCHEMA.fieldNames())
        )
        store.append(store.unseen(spark, deltas, deltas_sink) if again else deltas, deltas_sink)

    return start(orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
