"""Streaming catch-up loads over a folder where export files arrive.

Both jobs read arriving files with Structured Streaming, keep their progress
in a checkpoint, and make every micro-batch's writes idempotent, so a stop
at any point followed by a restart neither drops nor repeats an arrival.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from vigia.functions.dates import day_first_date
from vigia.sources.landing import PERIOD, export_period


def replay_arrivals(rows: DataFrame, landing: str) -> None:
    """Write a landed table back as the files that it came in, for a load that starts from its history.

    Each (``SOURCE_FILE``, ``LOADED_AT``) becomes one file below ``landing``
    whose modification time is ``LOADED_AT``. Streams read files in this order,
    so the folder is a log of the arrivals.
    """
    landed = F.unix_millis(F.col("LOADED_AT").cast("timestamp"))
    (rows.withColumns({"_landed": landed, "_file": F.sha1("SOURCE_FILE")}).repartition("_landed", "_file")
     .write.mode("append").partitionBy("_landed", "_file").parquet(landing))
    spark = rows.sparkSession
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    files = new_path(landing).getFileSystem(spark._jsc.hadoopConfiguration())
    for found in files.globStatus(new_path(f"{landing}/_landed=*/_file=*/*.parquet")):
        path = found.getPath()
        files.setTimes(path, int(path.toString().rsplit("_landed=", 1)[1].split("/")[0]), -1)


def _arrivals(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Arriving files, oldest first. None is too old to be read: a replayed history spans years."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").option("maxFileAge", "36500d").parquet(landing))


def _run(writer: DataStreamWriter, checkpoint: str, stop_after: int | None) -> StreamingQuery:
    """Run a stream until the files present are consumed, or stop it once ``stop_after`` batches are done."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    while stop_after is not None and q.isActive:
        done = q.lastProgress
        if done and done["batchId"] + 1 >= stop_after:
            q.stop()
            return q
        q.awaitTermination(0.05)
    q.awaitTermination()
    return q


def _in_partitions(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` in the partitions that ``keys`` names; only their files are read.

    ``keys`` has one row per partition that a batch touches, so the number of
    files in a batch bounds it.
    """
    wanted = F.lit(False)
    for row in keys.distinct().collect():
        wanted |= reduce(and_, (F.col(c).eqNullSafe(F.lit(v)) for c, v in row.asDict().items()))
    return df.where(wanted)


def ingest_periods(spark: SparkSession, landing: str, schema: StructType, target: str, received: str,
                   checkpoint: str, files_per_batch: int = 50, stop_after: int | None = None) -> StreamingQuery:
    """Land every arriving export file into its period partition of ``target``.

    Each micro-batch first stores its rows under ``received`` in a partition
    named by the batch id (overwritten on replay), then rebuilds every period it
    touched from all rows received for that period, replacing just those
    partitions of ``target``. Runs until the files present are consumed;
    ``stop_after`` ends it earlier, after so many batches of the checkpoint's
    life. The next call with the same ``checkpoint`` goes on where it ended.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("*", *export_period(), F.lit(batch_id).alias("_batch"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PERIOD, "_batch").parquet(received))
        so_far = _in_partitions(spark.read.parquet(received), rows.select(*PERIOD)).drop("_batch")
        (so_far.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PERIOD).parquet(target))

    return _run(_arrivals(spark, landing, schema, files_per_batch).writeStream.foreachBatch(land), checkpoint, stop_after)


def ingest_daily_counts(spark: SparkSession, landing: str, schema: StructType, target: str, checkpoint: str,
                        files_per_batch: int = 50, stop_after: int | None = None) -> StreamingQuery:
    """Keep (dataset, occurred_on, rows) current as export files arrive; late reports update old days.

    A streaming aggregation without watermark holds the running counts in the
    checkpointed state store; each micro-batch emits the changed days and
    upserts them into ``target``, partitioned by dataset and occurrence year,
    rewriting only the touched partitions (staged first, so the rewrite never
    reads what it overwrites).
    """
    counts = (_arrivals(spark, landing, schema, files_per_batch)
              .select(F.substring_index("SOURCE_FILE", "/", 1).alias("dataset"),
                      day_first_date("DATAOCORRENCIA").alias("occurred_on"))
              .where(F.col("occurred_on").isNotNull())
              .groupBy("dataset", "occurred_on").agg(F.count(F.lit(1)).alias("rows")))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("year", F.year("occurred_on"))
        try:
            table = spark.read.parquet(target)
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            merged = changed  # the first batch finds no table yet
        else:
            old = _in_partitions(table, changed.select("dataset", "year"))
            merged = old.join(changed, ["dataset", "occurred_on"], "left_anti").unionByName(changed)
        staging = f"{checkpoint}/_staging/{batch_id}"
        merged.write.mode("overwrite").parquet(staging)
        (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset", "year").parquet(target))

    return _run(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, stop_after)
