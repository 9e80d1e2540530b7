"""Ingest exposure deliveries as a stream into monthly partitions.

Each micro-batch of delivery files drops repeated rows within itself and rows that earlier batches landed, however long
ago, and writes what is left to a folder named by the batch (``batch=N/attempt=A/report_month=M``).  A batch that is
replayed after a stop writes another attempt; only the newest complete attempt of a batch is read.  So a stop at any point
and a rerun neither lose nor double a row.  Rows without an as-of date go to a quarantine table in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources import landing
from creditlens.sources.tables import EXPOSURE_SCHEMA

LANDED_SCHEMA = T.StructType([*EXPOSURE_SCHEMA.fields, T.StructField("report_month", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([*EXPOSURE_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("report_month", T.DateType())])


def exposure_stream(spark: SparkSession, base_dir: str, files_per_batch: int) -> DataFrame:
    """The extract as a file stream: its folder of delivery files, or the single file in ``base_dir``."""
    path = landing.table_dir(base_dir, "exposure_snapshots")
    reader = spark.readStream.schema(EXPOSURE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if landing.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "exposure_snapshots.parquet").parquet(base_dir)


def landed(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of a table of batches, or those of the batches ``before`` one."""
    out = None
    for batch in landing.folders(spark, table, "batch="):
        if before is not None and int(batch.partition("=")[2]) >= before:
            break
        attempts = [f"{table}/{batch}/{x}" for x in landing.folders(spark, f"{table}/{batch}", "attempt=")]
        if done := [x for x in attempts if landing.complete(spark, x)]:
            part = spark.read.schema(schema).parquet(done[-1])
            out = part if out is None else out.unionByName(part)
    return spark.createDataFrame([], schema) if out is None else out


def land_batch(rows: DataFrame, table: str, schema: T.StructType, batch: int) -> None:
    """Store the rows of one batch that no earlier batch has landed, each once."""
    spark = rows.sparkSession
    months = [x["report_month"] for x in rows.select("report_month").distinct().collect()]
    earlier = landed(spark, table, schema, batch).filter(F.coalesce(F.col("report_month").isin(months), F.lit(True)))
    new = rows.dropDuplicates(["extract_row_id"]).join(earlier.select("extract_row_id"), "extract_row_id", "left_anti")
    new.select(*schema.fieldNames()).write.partitionBy("report_month").parquet(f"{table}/batch={batch:012d}/{landing.new_name('attempt')}")


def ingest(spark: SparkSession, base_dir: str, table: str, quarantine: str, checkpoint: str, files_per_batch: int = 64) -> None:
    """Land all deliveries that are available now."""

    def land(rows: DataFrame, batch: int) -> None:
        rows = rows.withColumn("report_month", F.last_day(F.to_date("as_of_dt")))
        land_batch(rows.filter(F.col("as_of_dt").isNotNull()), table, LANDED_SCHEMA, batch)
        undated = rows.filter(F.col("as_of_dt").isNull()).withColumn("reason", F.lit("NO_AS_OF_DT"))
        land_batch(undated, quarantine, QUARANTINE_SCHEMA, batch)

    stream = exposure_stream(spark, base_dir, files_per_batch)
    stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_exposure_ingest(spark: SparkSession, base_dir: str, files_per_batch: int = 64) -> DataFrame:
    """Run the ingest to the end of the available deliveries and return the landed rows."""
    root = f"{landing.output_root(spark, base_dir)}/stream_exposure"
    ingest(spark, base_dir, f"{root}/landed", f"{root}/quarantine", f"{root}/checkpoint", files_per_batch)
    return landed(spark, f"{root}/landed", LANDED_SCHEMA)
