"""Reconciliation control totals of the capital fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_code
from creditlens.operators import capital as cap
from creditlens.plans.book import capital_book, scopes
from creditlens.sources.tables import DEFAULT_MONTH, MONTH_ROWS_SQL, month_exposures

OFF_BALANCE_PORTS = (
    [f"B1{c}" for c in "abcd"] + [f"B2{c}" for c in "abcd"] + [f"B{i}" for i in range(3, 9)] + [f"B9{c}" for c in "abcd"]
)
DERIVATIVE_PORTS = [f"B{i}" for i in range(10, 19)]
#: On-balance lines of the capital return, 1 to 71: portfolio, ``Y`` for short-term claims, risk weight.
RETURN_LINES = """
Ia_0 Ia_10 Ib_0 Ib_10 Ib_20 Ib_50 Ib_100 Ib_150 Ic_0
II4_20 II4_50 II4_100 II4_150 II5_0 II5_10 II5_20 II5_50 II5_100 II5_150 III_0
IV_20 IV_50 IV_100 IV_150 IV_Y_20 IV_Y_50 IV_Y_100 IV_Y_150 V_20 V_50 V_100 V_150 VI_20 VI_50 VI_100 VI_150
VII_20 VII_50 X19c_100 VII_150 VIII_0 VIII_100 VIII_20 VIIa VIIb VIIc VIId VIIe VII16_20 VII16_10 VII16_0
VIIIa_75 VIIIb_75 IX_35 IX_75 IX_100 X19a_100 X19b_100 X19d_100 X19e_100
XI_0 XI_10 XI_20 XI_50 XI_75 XI_100 XI_150 XIII_22a_1250 VII15b_1250 DUMMY_100 IIA_2a_1250
""".split()


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


# DuckDB statement of derivative_check for December 2014.
DERIVATIVE_CHECK_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_row_id) * FROM exposure_snapshots WHERE as_of_dt >= TIMESTAMP '2014-12-01 00:00:00' AND as_of_dt < TIMESTAMP '2015-01-01 00:00:00')
SELECT trim(port_cd) AS port_cd, trim(prod_sys_cd) AS prod_sys_cd, count(*) AS row_count,
       coalesce(sum(cur_exp_amt_hke), 0) AS current, coalesce(sum(potent_exp_amt_hke), 0) AS potential,
       coalesce(sum(appl_crm_amt_hke), 0) AS crm, coalesce(sum(risk_weighted_amt_hke), 0) AS rwa
FROM e WHERE trim(port_cd) IN ('B10','B11','B12','B13','B14','B15','B16','B17','B18')
GROUP BY 1, 2
UNION ALL
SELECT 'ALL', NULL, count(*), NULL, NULL, NULL, coalesce(sum(risk_weighted_amt_hke), 0) FROM e
"""

def off_balance_check(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Off-balance totals by port and CCF with port subtotals and an overall total."""
    e = month_exposures(spark, base_dir, month).withColumn("port_cd", clean_code("port_cd")).filter(
        F.col("port_cd").isin(OFF_BALANCE_PORTS))
    r = e.rollup("port_cd", "ccf").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("row_count"), _sum0("cur_bal_off_hke").alias("principal"),
        _sum0("appl_crm_amt_hke").alias("crm"), _sum0("risk_weighted_amt_hke").alias("rwa"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return r.select(level.alias("level"), "port_cd", "ccf", "row_count", "principal", "crm", "rwa")


def derivative_check(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Derivative and repo totals by port and source system, plus whole-book row count and RWA."""
    e = month_exposures(spark, base_dir, month)
    d = e.withColumn("port_cd", clean_code("port_cd")).filter(F.col("port_cd").isin(DERIVATIVE_PORTS))
    g = d.groupBy("port_cd", clean_code("prod_sys_cd").alias("prod_sys_cd")).agg(
        F.count(F.lit(1)).alias("row_count"), _sum0("cur_exp_amt_hke").alias("current"),
        _sum0("potent_exp_amt_hke").alias("potential"), _sum0("appl_crm_amt_hke").alias("crm"),
        _sum0("risk_weighted_amt_hke").alias("rwa"))
    whole = e.agg(F.lit("ALL").alias("port_cd"), F.lit(None).cast("string").alias("prod_sys_cd"),
                  F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("double").alias("current"),
                  F.lit(None).cast("double").alias("potential"), F.lit(None).cast("double").alias("crm"),
                  _sum0("risk_weighted_amt_hke").alias("rwa"))
    return g.unionByName(whole)


def return_line():
    """Line of the capital return for an on-balance row of the capital book; 99 for one that has none."""
    weight = F.col("appl_risk_weight").cast("long").cast("string")
    weight = F.when(F.col("appl_risk_weight") % 1 == 0, weight)
    short = F.coalesce(F.col("short_term") & (F.col("port_cd") == "IV"), F.lit(False))
    code = F.concat(F.col("port_cd"), F.when(short, "_Y_").otherwise("_"), weight)
    line = F.array_position(F.array(*[F.lit(x) for x in RETURN_LINES]), code)
    return F.when(line > 0, line).otherwise(99).cast("int")


def on_balance_check(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """On-balance pre-CRM, post-CRM and RWA in thousands by scope, return line, port and weight, with a total per scope.

    Level 1 rows are totals (no line). Sheet exposures count before mitigation as after it.
    """
    book = capital_book(spark, base_dir, month).filter(~F.coalesce(F.col("port_cd").startswith("B"), F.lit(False)))
    pre = F.when(F.col("source") == "EXTRACT", F.col("orig_crm_trn")).otherwise(F.col("appl_crm_amt_hke"))
    t = cap.allocate_pre_crm(book).select(F.explode(scopes()).alias("scope"), return_line().alias("line"), "port_cd", "appl_risk_weight",
                                          pre.alias("pre"), "appl_crm_amt_hke", "risk_weighted_amt_hke")
    detail = ["line", "port_cd", "appl_risk_weight"]
    r = t.groupingSets([["scope", *detail], ["scope"]], "scope", *detail).agg(
        F.grouping("line").cast("int").alias("level"), F.count(F.lit(1)).alias("row_count"), (_sum0("pre") / 1000.0).alias("pre_crm_k"),
        (_sum0("appl_crm_amt_hke") / 1000.0).alias("post_crm_k"), (_sum0("risk_weighted_amt_hke") / 1000.0).alias("rwa_k"))
    return r.select("scope", "level", *detail, "row_count", "pre_crm_k", "post_crm_k", "rwa_k")


def reconcile_capital_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """On-balance, off-balance and derivative control totals in one long table for review."""
    on = on_balance_check(spark, base_dir, month).filter(F.col("scope") == "CONSOLIDATED").select(
        F.lit("ON_BALANCE").alias("book"),
        F.when(F.col("level") == 1, "TOTAL").otherwise(F.concat_ws("/", "line", "port_cd", "appl_risk_weight")).alias("item"), "row_count",
        (F.col("post_crm_k") * 1000.0).alias("crm"), (F.col("rwa_k") * 1000.0).alias("rwa"))
    off = off_balance_check(spark, base_dir, month).filter(F.col("level") <= 1).select(
        F.lit("OFF_BALANCE").alias("book"), F.coalesce("port_cd", F.lit("TOTAL")).alias("item"), "row_count", "crm", "rwa")
    der = derivative_check(spark, base_dir, month).select(
        F.lit("DERIVATIVE").alias("book"), F.concat_ws("/", "port_cd", "prod_sys_cd").alias("item"), "row_count",
        "crm", "rwa")
    return on.unionByName(off).unionByName(der)


OFF_BALANCE_CHECK_SQL = MONTH_ROWS_SQL + """, o AS (SELECT *, trim(port_cd) AS p FROM e
    WHERE regexp_full_match(trim(port_cd), 'B1[a-d]|B2[a-d]|B[3-8]|B9[a-d]'))
SELECT 2 - grouping(ccf) - grouping(p) AS level, p, ccf, count(*), coalesce(sum(cur_bal_off_hke), 0), coalesce(sum(appl_crm_amt_hke), 0),
       coalesce(sum(risk_weighted_amt_hke), 0) FROM o GROUP BY ROLLUP (p, ccf)"""
