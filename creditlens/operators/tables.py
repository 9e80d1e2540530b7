"""Generic table operators used across the mart.

Business rules here are row-ordered ("keep the first row", "number the
rows of a key").  On Spark these are written so that no single key has to
be handled by one task: per-key choices are the minimum of a struct
(partial aggregation happens map-side), and numbering inside a key splits
the key into ordered buckets first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_first(c) -> Column:
    """Sort key: ascending, nulls first."""
    c = _c(c)
    return F.struct(c.isNotNull(), c)


def asc_last(c) -> Column:
    """Sort key: ascending, nulls last."""
    c = _c(c)
    return F.struct(c.isNull(), c)


def desc_first(c) -> Column:
    """Sort key: descending (numbers), nulls first."""
    c = _c(c)
    return F.struct(c.isNotNull(), -c)


def desc_last(c) -> Column:
    """Sort key: descending (numbers), nulls last."""
    c = _c(c)
    return F.struct(c.isNull(), -c)


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``.

    Keys group with null equal to null.  Implemented as ``min`` of a struct
    whose leading fields are the sort keys, so Spark combines partial
    minima before the shuffle and a hot key costs no more than a cold one.
    """
    payload = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in keep])
    picked = df.groupBy(*keys).agg(F.min(payload).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in keep])


def number_within(
    df: DataFrame, key: Column, order_col: str, seq_name: str = "seq", size_name: str | None = None,
    bucket_width: float = 1 << 16, number_type: str = "int",
) -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order_col`` order.

    ``key`` is one column (use a struct for several; struct equality treats
    null fields as equal).  Rows are first cut into ordered buckets of
    ``order_col`` (numeric); bucket sizes are counted by a hash aggregate and
    turned into offsets, and the final ``row_number`` runs inside one bucket.
    A key holding a third of the table is therefore spread over many tasks.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    tagged = df.withColumn("_nk", key).withColumn("_nb", bucket)
    sizes = tagged.groupBy("_nk", "_nb").agg(F.count(F.lit(1)).alias("_nc"))
    by_key = Window.partitionBy("_nk")
    offsets = sizes.select(
        "_nk", "_nb",
        (F.sum("_nc").over(by_key.orderBy("_nb")) - F.col("_nc")).alias("_noff"),
        F.sum("_nc").over(by_key).alias("_nsize"),
    )
    within = Window.partitionBy("_nk", "_nb").orderBy(F.col(order_col))
    out = tagged.join(offsets, ["_nk", "_nb"]).withColumn(
        seq_name, (F.col("_noff") + F.row_number().over(within)).cast(number_type)
    )
    if size_name:
        out = out.withColumn(size_name, F.col("_nsize").cast(number_type))
    return out.drop("_nk", "_nb", "_noff", "_nsize")


def count_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Distinct count where a null key is one value (``count_distinct`` would drop it)."""
    return F.count_distinct(F.struct(*[F.col(k) for k in keys]))


def frequency(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """One-way frequency with percent and cumulative percent in code-point order.

    The running sum runs over the aggregated result (one row per value), not
    over the input.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    whole = Window.partitionBy()
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    pct = F.col(count_name) / F.sum(count_name).over(whole) * 100.0
    return counts.withColumn("pct", pct).withColumn("cum_pct", F.sum("pct").over(running))


def crosstab(df: DataFrame, by: tuple[str, Sequence[str]], row: tuple[str, Sequence[str]], column: tuple[str, dict[str, str]], value: str) -> DataFrame:
    """Sums of ``value`` with the values of ``row`` down and those of ``column`` across, for each value of ``by``.

    All values are given (those of ``column`` with the names of their result columns), so the layout doesn't depend on the
    data: every row is there, empty cells are 0, and a row ``TOTAL`` and a column ``total`` add up the rest. A value outside
    the layout would be missing from the totals, so it stops the job instead.
    """
    (group, groups), (down, rows), (across, columns) = by, row, column
    outside = F.concat(F.lit("outside the layout: "), F.concat_ws(", ", group, down, across))
    listed = F.coalesce(F.col(group).isin(*groups) & F.col(down).isin(*rows) & F.col(across).isin(*columns), F.lit(False))
    cells = df.select(group, F.when(listed, F.col(down)).otherwise(F.raise_error(outside)).alias(down), across, value)
    frame = df.sparkSession.createDataFrame([(g, r) for g in groups for r in rows], f"{group} string, {down} string")
    cells = cells.unionByName(frame, allowMissingColumns=True).withColumn(down, F.explode(F.array(down, F.lit("TOTAL"))))
    total = lambda x, name: F.coalesce(F.sum(x), F.lit(0.0)).alias(name)
    return cells.groupBy(group, down).agg(
        *[total(F.when(F.col(across) == x, F.col(value)), name) for x, name in columns.items()], total(F.col(value), "total"))
