"""Continuous trace ingestion with Structured Streaming.

Exported trace files are read as a file stream (oldest first, a bounded number of files per
micro-batch). Each micro-batch is merged into the day-partitioned trace table: copies within
the batch collapse, and traces already stored in the touched days are skipped. Because that
merge is idempotent, a micro-batch replayed after a failure or restart adds nothing twice, and
progress is tracked by the stream checkpoint, so a stop at any point loses nothing.

The hourly traffic view is maintained by the same stream: for every day that received traces,
its hour windows are recomputed from the stored traces and that day's partition of the view is
replaced. Late exports therefore update the windows they belong to, however late they arrive,
without keeping unbounded streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore import session
from lakeshore.operators import traces as tr
from lakeshore.sources.schemas import SCHEMAS


def refresh_hourly(spark: SparkSession, trace_table: str, hourly_table: str, days: list) -> None:
    """Recompute the hourly view for `days` from the trace table and replace those partitions."""
    if not days:
        return
    spark.sql(f"REFRESH TABLE {session.qualified(trace_table)}")
    stored = spark.table(session.qualified(trace_table)).filter(F.col("day").isin(days))
    view = tr.hourly_status(stored).withColumn("day", tr.utc_day(F.unix_millis("window_start")))
    path = session.current_location(spark, hourly_table)
    if path is None:
        session.overwrite_table(view, hourly_table, partition_by=["day"])
        return
    (view.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    spark.sql(f"MSCK REPAIR TABLE {session.qualified(hourly_table)}")
    spark.sql(f"REFRESH TABLE {session.qualified(hourly_table)}")


def start_trace_ingest(spark: SparkSession, source_dir: str, trace_table: str, checkpoint: str,
                       hourly_table: str | None = None, files_per_batch: int = 4,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream from exported trace files under `source_dir`.

    With `available_now` the stream processes what is there in micro-batches and stops (a
    scheduled incremental run); otherwise it keeps running."""
    exports = (spark.readStream.schema(SCHEMAS["traces"])
               .option("maxFilesPerTrigger", files_per_batch)
               .option("recursiveFileLookup", "true")
               .parquet(source_dir))

    def merge(batch: DataFrame, _batch_id: int) -> None:
        days = tr.merge_traces(batch, trace_table)
        if hourly_table is not None:
            refresh_hourly(batch.sparkSession, trace_table, hourly_table, days)

    writer = (exports.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
              .queryName(f"ingest_{session.qualified(trace_table).replace('.', '_')}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_trace_ingest(spark: SparkSession, source_dir: str, trace_table: str, checkpoint: str,
                     hourly_table: str | None = None, files_per_batch: int = 4) -> None:
    """Process every export available now and wait until done."""
    query = start_trace_ingest(spark, source_dir, trace_table, checkpoint, hourly_table, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
