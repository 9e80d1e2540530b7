"""Gapless numbers within keys that may hold any share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_key(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps.

    Rows are dealt by a hash of ``order`` into four times as many buckets as there are shuffle partitions, numbered in
    their bucket, and moved up by the number of rows of the same key in earlier buckets. No task sees all rows of a key.
    The numbers depend only on the values in ``order``; rows that agree in all of them share their places in any way.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = before.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)) - 1
    numbered = dealt.withColumn("_own", own).join(before, [key, "_bucket"])
    return numbered.withColumn(name, F.col("_before") + F.col("_own")).drop("_bucket", "_own", "_before")
