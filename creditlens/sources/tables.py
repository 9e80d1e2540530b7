"""Reading the month-end extracts.

Every extract is a Parquet table under one folder.  Month selection is a
half-open timestamp range on the raw column so that Parquet row-group
statistics can skip other months; repeated deliveries are removed by the
extract's own row id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import month_bounds, month_end

DEFAULT_MONTH = _dt.date(2014, 12, 31)

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()

EXPOSURE_SCHEMA = T.StructType(
    [T.StructField("extract_row_id", _L), T.StructField("as_of_dt", _TS), T.StructField("loaded_at", _TS)]
    + [
        T.StructField(n, _S)
        for n in ["entity", "appl_cd", "acct_id", "orig_port_cd", "port_cd", "coll_acct_id"]
    ]
    + [T.StructField("coll_rec_nbr", _I), T.StructField("coll_chg_pri_nbr", _I)]
    + [
        T.StructField(n, _S)
        for n in [
            "prod_sys_cd", "acct_prod", "curr_cd", "country_cd", "cust_sec_id", "cust_name",
            "group_name", "cust_bk_group", "cust_sub_typ_cd", "cust_sic_cd", "fac_ref", "fac_typ",
            "fac_usage_cd", "exp_ref", "short_term_claim_ind",
        ]
    ]
    + [
        T.StructField(n, _D)
        for n in [
            "orig_crm_amt_hke", "appl_crm_amt_hke", "orig_risk_weight", "appl_risk_weight",
            "risk_weighted_amt_hke", "ccf", "cur_bal_on_hke", "cur_bal_off_hke", "cur_exp_amt_hke",
            "potent_exp_amt_hke", "orig_ltv_ratio", "cur_ltv_ratio",
        ]
    ]
    + [T.StructField("acct_mat_dt", _TS)]
)

EXPOSURE_KEY = [
    "entity", "appl_cd", "acct_id", "orig_port_cd", "port_cd",
    "coll_acct_id", "coll_rec_nbr", "coll_chg_pri_nbr",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse exposure extract with its declared schema."""
    return read_table(spark, base_dir, "exposure_snapshots", EXPOSURE_SCHEMA)


def exposure_months(spark: SparkSession, base_dir: str) -> list[_dt.date]:
    """The month ends for which the extract has rows, in order."""
    months = read_exposures(spark, base_dir).select(F.last_day(F.to_date("as_of_dt")).alias("month")).distinct().where("month is not null")
    return sorted(x["month"] for x in months.collect())


def in_month(ts_col: str, month=DEFAULT_MONTH):
    """Predicate: the timestamp (or date) falls in the calendar month.

    Written as a range on the stored column, not ``to_date(col)``, so the
    comparison is pushed into the Parquet scan.
    """
    first, _, nxt = month_bounds(month)
    lo = F.lit(_dt.datetime(first.year, first.month, first.day)).cast("timestamp_ntz")
    hi = F.lit(_dt.datetime(nxt.year, nxt.month, nxt.day)).cast("timestamp_ntz")
    c = F.col(ts_col)
    return (c >= lo) & (c < hi)


def month_snapshot(extract: DataFrame, month=DEFAULT_MONTH, ts_col: str = "as_of_dt") -> DataFrame:
    """Rows of the extract whose as-of timestamp falls in the month, as delivered."""
    return extract.filter(in_month(ts_col, month))


def drop_redelivered(extract: DataFrame, row_id: str = "extract_row_id") -> DataFrame:
    """One copy of each delivered row (copies share their row id and are identical)."""
    return extract.dropDuplicates([row_id])


def month_or_all(table: DataFrame, month) -> DataFrame:
    """Rows of the month by ``as_of_dt``; without a month, all dated rows with their month end as ``report_month``."""
    if month is not None:
        return table.filter(in_month("as_of_dt", month))
    return table.filter("as_of_dt is not null").withColumn("report_month", F.last_day(F.to_date("as_of_dt")))


def by_month(table: DataFrame) -> list[str]:
    """The month column of a table that holds several months; nothing for one month."""
    return [x for x in table.columns if x == "report_month"]


def month_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The exposure rows of a month, or of all months (``month_or_all``), each extract row once."""
    return drop_redelivered(month_or_all(read_exposures(spark, base_dir), month))


def month_of(table: DataFrame, month=DEFAULT_MONTH, col: str = "report_month") -> DataFrame:
    """Rows of a table keyed by a month-end date column."""
    return table.filter(F.col(col) == F.lit(month_end(month)))


def month_details(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Capital-assessment detail rows of a month, or of all months."""
    return month_or_all(read_table(spark, base_dir, "capital_details"), month)


def month_allocations(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Collateral allocation rows of a month, or of all months."""
    return month_or_all(read_table(spark, base_dir, "collateral_allocations"), month)


#: DuckDB: the exposure rows of December 2014, each once, as ``e``; starts the statements that tests compare queries with.
MONTH_ROWS_SQL = """WITH e AS (SELECT DISTINCT ON (extract_row_id) * FROM exposure_snapshots
WHERE as_of_dt >= TIMESTAMP '2014-12-01' AND as_of_dt < TIMESTAMP '2015-01-01')"""
