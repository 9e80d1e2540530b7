"""Which months each monthly source holds, to look at before a run."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_code, month_end
from creditlens.sources.tables import read_table

#: Monthly tables and the column that tells their month.
MONTH_COLUMN = {
    "exposure_snapshots": "as_of_dt", "capital_details": "as_of_dt", "collateral_allocations": "as_of_dt", "loan_accounts": "report_month",
    "watchlist": "report_month",
}
#: Sources inside the card performance history.
CARD_SOURCES = ["CRD", "PIL"]


def rows_by_month(rows: DataFrame, source: Column, month: Column, count: Column) -> DataFrame:
    return rows.groupBy(source.alias("source"), F.last_day(month).alias("month")).agg(count.alias("row_count"))


def month_calendar(spark: SparkSession, base_dir: str, first=_dt.date(2009, 1, 1), last=_dt.date(2014, 12, 31)) -> DataFrame:
    """Rows of each monthly source in every month from ``first`` to ``last``, absent months included.

    A redelivered exposure row counts once.
    """
    found = []
    for name, column in MONTH_COLUMN.items():
        count = F.count_distinct("extract_row_id") if name == "exposure_snapshots" else F.count(F.lit(1))
        found.append(rows_by_month(read_table(spark, base_dir, name), F.lit(name), F.to_date(column), count))
    number = F.lpad(F.col("rpt_mth").cast("string"), 6, "0")
    month = F.concat_ws("-", F.substring(number, 1, 4), F.substring(number, 5, 2), F.lit("01")).try_cast("date")
    found.append(rows_by_month(read_table(spark, base_dir, "card_performance"), clean_code("src"), month, F.count(F.lit(1))))
    months = F.sequence(F.lit(month_end(first).replace(day=1)), F.lit(month_end(last)), F.expr("interval 1 month"))
    calendar = spark.range(1).select(F.explode(F.array(*map(F.lit, [*MONTH_COLUMN, *CARD_SOURCES]))).alias("source"), F.explode(months).alias("month"))
    held = reduce(DataFrame.unionByName, found)
    out = calendar.withColumn("month", F.last_day("month")).join(held, ["source", "month"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    return out.select("source", "month", "row_count", (F.col("row_count") > 0).alias("present"))


MONTH_CALENDAR_SQL = """
WITH s AS (SELECT 'exposure_snapshots' AS source, last_day(as_of_dt) AS month, count(DISTINCT extract_row_id) AS n FROM exposure_snapshots GROUP BY ALL
    UNION ALL SELECT 'capital_details', last_day(as_of_dt), count(*) FROM capital_details GROUP BY ALL
    UNION ALL SELECT 'collateral_allocations', last_day(as_of_dt), count(*) FROM collateral_allocations GROUP BY ALL
    UNION ALL SELECT 'loan_accounts', last_day(report_month), count(*) FROM loan_accounts GROUP BY ALL
    UNION ALL SELECT 'watchlist', last_day(report_month), count(*) FROM watchlist GROUP BY ALL
    UNION ALL SELECT trim(src), last_day(make_date(rpt_mth // 100, rpt_mth % 100, 1)), count(*) FROM card_performance GROUP BY ALL),
c AS (SELECT unnest(['exposure_snapshots', 'capital_details', 'collateral_allocations', 'loan_accounts', 'watchlist', 'CRD', 'PIL']) AS source, i
      FROM range(72) t(i))
SELECT c.source, last_day(DATE '2009-01-01' + to_months(i::INTEGER)) AS month, coalesce(n, 0), coalesce(n, 0) > 0
FROM c LEFT JOIN s ON s.source = c.source AND s.month = last_day(DATE '2009-01-01' + to_months(i::INTEGER))"""
