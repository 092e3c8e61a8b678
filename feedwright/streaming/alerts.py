"""Error alerts over the audit log read as a stream.

Error runs are counted per raw table in tumbling windows of ``finished_at``.
The streaming aggregate emits updated windows each micro-batch; the sink
keeps every update with its batch id, and the alert table is the latest
update per window and table.  Counts live in the checkpointed state, so a
restart resumes without counting a run twice.  The state is one counter per
window and table, so it stays small without a watermark; pass ``watermark``
to bound it when late runs beyond that delay may be ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedwright.plans.monitoring import error_runs
from feedwright.sources.tables import nullable_schema, read_parquet
from feedwright.specs import PIPELINE_RUNS

ALERT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("error_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def run_stream(spark: SparkSession, folder: str, glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(nullable_schema(PIPELINE_RUNS.schema))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def error_alert_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str, window: str = "5 minutes",
                       watermark: str | None = None, glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the windowed error count over audit files in ``folder``; updates go to ``sink``."""
    runs = error_runs(run_stream(spark, folder, glob, max_files_per_trigger))
    if watermark:
        runs = runs.withWatermark("finished_at", watermark)
    counts = runs.groupBy(F.window("finished_at", window).alias("w"), "table_name").agg(
        F.count(F.lit(1)).alias("error_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "table_name",
                      "error_count", F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(sink))

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, sink: str, threshold: int = 0) -> DataFrame:
    """The alert table: the latest count per window and table, above ``threshold``."""
    updates = read_parquet(spark, sink, ALERT_SCHEMA)
    latest = updates.groupBy("window_start", "table_name").agg(
        F.max_by(F.struct("window_end", "error_count"), "batch_id").alias("u"))
    return latest.select("window_start", F.col("u.window_end").alias("window_end"), "table_name",
                         F.col("u.error_count").alias("error_count")).filter(F.col("error_count") > threshold)
