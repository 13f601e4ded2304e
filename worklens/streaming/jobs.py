"""Streaming jobs. Each reads its source as a file stream, keeps its progress in a
checkpoint folder and can be stopped and restarted without loss or duplicates. With
``available_now`` a run processes what has arrived and stops (a scheduled catch-up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from worklens.operators import sinks, upsert
from worklens.sources import landing
from worklens.streaming import clicks


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream, whether it is one file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if sinks.is_file(spark, path):  # a stream reads folders only
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def log_button_selections(stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                          available_now: bool = True):
    """Append ``(delivery_id, received_at, user_id, answer)`` of each qualifying delivery to
    the selections table and the others to the quarantine table (file sinks, exactly once
    through their commit logs)."""
    parsed = clicks.parse_clicks(stream)
    good = clicks.selections(parsed).drop("action_ts")
    q1 = _run(good.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", f"{checkpoint}/selections").outputMode("append"), available_now)
    q2 = _run(clicks.quarantined(parsed).writeStream.format("parquet").option("path", quarantine)
              .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"), available_now)
    return q1, q2


def selection_counts_by_day(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep selections and distinct users per (click day, answer) current. No watermark:
    every delivery counts however late it arrives. Two queries keep the two counts (the
    distinct users through a de-duplication per (day, answer, user)); each trigger replaces
    its small count table, and ``read_selection_counts`` joins them."""
    sel = clicks.selections(clicks.parse_clicks(stream))

    def replace(path: str):
        def write(batch: DataFrame, _batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        return write

    q1 = _run(clicks.deliveries_by_day(sel).writeStream.outputMode("complete")
              .foreachBatch(replace(f"{table}/deliveries"))
              .option("checkpointLocation", f"{checkpoint}/deliveries"), available_now)
    q2 = _run(clicks.users_by_day(sel).writeStream.outputMode("complete")
              .foreachBatch(replace(f"{table}/users"))
              .option("checkpointLocation", f"{checkpoint}/users"), available_now)
    return q1, q2


def read_selection_counts(spark: SparkSession, table: str) -> DataFrame:
    """``(click_date, answer, selections, users)`` from the two count tables. While one of
    them is ahead of the other, its new days show a zero for the other's count."""
    deliveries = spark.read.parquet(f"{table}/deliveries")
    users = spark.read.parquet(f"{table}/users")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return deliveries.join(users, ["click_date", "answer"], "full").select(
        "click_date", "answer", count("selections"), count("users"))


def stream_current_works(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert arriving record versions into the current-works table by id; an older version
    arriving late never replaces a newer one."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert.merge_latest(batch, table, "id", "updated_date")

    return _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint),
                available_now)


def file_reference_counts(files: DataFrame) -> DataFrame:
    """Per landing file version: its run date and the reference counts of its objects (an
    empty list for an unreadable file, so it still replaces an older version)."""
    objects = landing.parse_works(files, "path", "modified_at")
    per_id = (objects.select("path", "modified_at", F.explode("referenced_works").alias("cited_id"))
              .where(F.col("cited_id").isNotNull())
              .groupBy("path", "modified_at", "cited_id").agg(F.count("*").alias("refs")))
    per_file = per_id.groupBy("path", "modified_at").agg(
        F.collect_list(F.struct("cited_id", "refs")).alias("counts"))
    return (files.select("path", "modified_at", landing.run_folder_date("path").alias("run_date"))
            .join(per_file, ["path", "modified_at"], "left")
            .withColumn("counts", F.coalesce("counts", F.array().cast(
                ArrayType(StructType([StructField("cited_id", StringType()), StructField("refs", LongType())]))))))


def stream_batch_reference_counts(stream: DataFrame, files_table: str, counts_table: str,
                                  checkpoint: str, available_now: bool = True):
    """Keep per-run reference counts over the live landing files. Each micro-batch upserts
    the newest version of its paths into a per-file table (retracting a replaced version's
    counts) and recomputes only the run dates it touched."""
    spark = stream.sparkSession

    def apply(batch: DataFrame, _batch_id: int) -> None:
        per_file = file_reference_counts(batch)
        # A path's run date is fixed by its folder, so it partitions the per-file table.
        upsert.merge_latest(per_file, files_table, "path", "modified_at", partition_cols=("run_date",))
        runs = [r[0] for r in per_file.select("run_date").distinct().collect() if r[0] is not None]
        if not runs:
            return
        live = upsert.read_merged(spark, files_table, "path", "modified_at", F.col("run_date").isin(runs))
        counts = (live.select("run_date", F.inline("counts"))
                  .groupBy("run_date", "cited_id").agg(F.sum("refs").cast("long").alias("refs")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_date").parquet(counts_table))
        present = {r[0] for r in live.where(F.size("counts") > 0).select("run_date").distinct().collect()}
        for run in runs:
            if run not in present:
                # Every live file of this run is now unreadable or holds no references.
                (spark.createDataFrame([], "cited_id string, refs bigint").write.mode("overwrite")
                 .parquet(f"{counts_table}/run_date={run.isoformat()}"))

    return _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint),
                available_now)
