"""Capital exposure fact jobs: enrichment, classification and control tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, clean_code, upper_code
from creditlens.operators import capital as cap
from creditlens.operators.tables import count_keys
from creditlens.sources.tables import (
    DEFAULT_MONTH, MONTH_ROWS_SQL, drop_redelivered, month_allocations, month_details, month_exposures, read_exposures, read_table,
)


# DuckDB statement of account_collateral for December 2014, used as an independent check.
ACCOUNT_COLLATERAL_SQL = """
SELECT acct_key,
       sum(pos_amt_hke) AS pos_amt, sum(allocated_cmv_hke) AS allocated,
       sum(residual_cmv_hke) AS residual, sum(uncover_amt_hke) AS uncovered,
       CASE WHEN sum(allocated_cmv_hke) IS NULL AND sum(residual_cmv_hke) IS NULL THEN NULL
            ELSE coalesce(sum(allocated_cmv_hke), 0) + coalesce(sum(residual_cmv_hke), 0) END AS cmv
FROM (SELECT nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS acct_key, *
      FROM collateral_allocations WHERE as_of_dt >= TIMESTAMP '2014-12-01 00:00:00' AND as_of_dt < TIMESTAMP '2015-01-01 00:00:00')
WHERE acct_key IS NOT NULL
GROUP BY acct_key
"""

# DuckDB statement of counterparty_count for December 2014.
COUNTERPARTY_COUNT_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_row_id) * FROM exposure_snapshots WHERE as_of_dt >= TIMESTAMP '2014-12-01 00:00:00' AND as_of_dt < TIMESTAMP '2015-01-01 00:00:00'),
k AS (SELECT upper(trim(entity)) AS entity, nullif(trim(port_cd), '') AS port_cd, trim(cust_sec_id) AS cust,
             nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS acct FROM e)
SELECT entity, port_cd, count(*) AS row_count,
       count(DISTINCT cust) + max(CASE WHEN cust IS NULL THEN 1 ELSE 0 END) AS counterparties,
       count(DISTINCT acct) + max(CASE WHEN acct IS NULL THEN 1 ELSE 0 END) AS accounts
FROM k GROUP BY entity, port_cd
"""

# DuckDB statement of exposure_subtotals for December 2014.
EXPOSURE_SUBTOTALS_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_row_id) * FROM exposure_snapshots WHERE as_of_dt >= TIMESTAMP '2014-12-01 00:00:00' AND as_of_dt < TIMESTAMP '2015-01-01 00:00:00'),
k AS (SELECT upper(trim(entity)) AS entity, coalesce(nullif(trim(port_cd), ''), 'NONE') AS port,
             appl_crm_amt_hke, risk_weighted_amt_hke FROM e)
SELECT CASE grouping(entity, port) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS level, entity, port,
       count(*) AS row_count, coalesce(sum(appl_crm_amt_hke), 0) AS crm, coalesce(sum(risk_weighted_amt_hke), 0) AS rwa
FROM k GROUP BY ROLLUP (entity, port)
"""

def account_collateral(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Per-account collateral totals and collateral market value for the month."""
    return cap.account_collateral(month_allocations(spark, base_dir, month)).select(
        "acct_key", "pos_amt", "allocated", "residual", "uncovered", "cmv"
    )


def collateral_by_type(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Per-account collateral by type group, floored at zero."""
    return cap.collateral_by_type(month_allocations(spark, base_dir, month))


def exposures_with_detail(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    return cap.attach_capital_attributes(month_exposures(spark, base_dir, month), month_details(spark, base_dir, month))


def attach_capital_attributes(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Each exposure row of the month with its capital-assessment attributes."""
    return exposures_with_detail(spark, base_dir, month).select(
        "extract_row_id", "flag_icaap", *cap.DETAIL_ATTRIBUTES[:5], "on_off_ind", "elim_lvl"
    )


def attach_guarantors(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Each exposure row of the month with its guarantor id and name."""
    g = read_table(spark, base_dir, "guarantors")
    return cap.attach_guarantors(month_exposures(spark, base_dir, month), g).select(
        "extract_row_id", "guarantor_id", "guarantor_name"
    )


def reclassify_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Ordered portfolio and risk-weight corrections with before-values and rule code."""
    return cap.reclassify(month_exposures(spark, base_dir, month)).select(
        "extract_row_id", "port_cd", "orig_port_cd", "port_cd_iw", "orig_port_cd_iw",
        "appl_risk_weight", "orig_risk_weight", "short_term", "rwa", "flag_adj",
    )


def flag_intercompany(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Exposures to the bank's own group companies, for combined and consolidated elimination."""
    rows = cap.flag_intercompany(month_exposures(spark, base_dir, month), read_table(spark, base_dir, "group_companies"))
    return rows.select("extract_row_id", upper_code("entity").alias("entity"), clean_code("port_cd").alias("port_cd"),
                       "cust_name", "elim_combined", "elim_consolidated")


def classified_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    return cap.asset_class(exposures_with_detail(spark, base_dir, month))


def asset_class(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Regulatory asset class of each exposure row, with the fallback port of unmapped codes."""
    return classified_exposures(spark, base_dir, month).select("extract_row_id", "asset_class", "fallback_port")


def business_unit(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Business unit and unit group of each exposure row."""
    facilities = read_table(spark, base_dir, "real_estate_facilities")
    return cap.business_unit(classified_exposures(spark, base_dir, month), facilities).select(
        "extract_row_id", upper_code("entity").alias("entity"), "icaap_bus_unit", "asset_class",
        "ind_bus_unit", "bu_group",
    )


def allocate_pre_crm(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Equal split of each account's repeated pre-mitigation amount over its slices."""
    return cap.allocate_pre_crm(month_exposures(spark, base_dir, month)).select(
        "extract_row_id", "slice_count", "orig_crm_trn"
    )


def flag_debt_securities(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Available-for-sale debt security flag of each exposure row."""
    return cap.flag_debt_securities(month_exposures(spark, base_dir, month)).select("extract_row_id", "is_afs")


def stable_slice_id(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Run-stable identity of each exposure slice within its business key."""
    return cap.stable_slice_id(month_exposures(spark, base_dir, month)).select(
        "extract_row_id", "key_seq", "key_size", "slice_id"
    )


def counterparty_count(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rows, distinct counterparties and distinct accounts per entity and portfolio."""
    e = month_exposures(spark, base_dir, month)
    port = clean_code("port_cd")
    e = e.select(
        upper_code("entity").alias("entity"),
        F.when(port != "", port).alias("port_cd"),
        clean_code("cust_sec_id").alias("_cust"),
        acct_key("acct_id").alias("_acct"),
    )
    return e.groupBy("entity", "port_cd").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_keys(e, ["_cust"]).alias("counterparties"),
        count_keys(e, ["_acct"]).alias("accounts"),
    )


def exposure_subtotals(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Exposure and RWA by entity and portfolio with entity subtotals and a grand total."""
    e = month_exposures(spark, base_dir, month)
    port = clean_code("port_cd")
    e = e.select(
        upper_code("entity").alias("entity"),
        F.coalesce(F.when(port != "", port), F.lit("NONE")).alias("port"),
        "appl_crm_amt_hke", "risk_weighted_amt_hke",
    )
    r = e.rollup("entity", "port").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("appl_crm_amt_hke"), F.lit(0.0)).alias("crm"),
        F.coalesce(F.sum("risk_weighted_amt_hke"), F.lit(0.0)).alias("rwa"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return r.select(level.alias("level"), "entity", "port", "row_count", "crm", "rwa")


def rwa_tie_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported against recomputed risk-weighted amount per entity and month."""
    e = read_exposures(spark, base_dir).filter(F.col("as_of_dt").isNotNull()).dropDuplicates(["extract_row_id"])
    port = clean_code("port_cd")
    f = F.when(port.startswith("B") & F.col("ccf").isNotNull(), F.col("ccf") / 100.0).otherwise(F.lit(1.0))
    computed = F.col("appl_crm_amt_hke") * F.col("appl_risk_weight") / 100.0 * f
    g = e.select(
        F.last_day(F.to_date("as_of_dt")).alias("month"), upper_code("entity").alias("entity"),
        "risk_weighted_amt_hke", computed.alias("_computed"),
    ).groupBy("month", "entity").agg(
        F.coalesce(F.sum("risk_weighted_amt_hke"), F.lit(0.0)).alias("reported"),
        F.coalesce(F.sum("_computed"), F.lit(0.0)).alias("computed"),
    )
    return g.withColumn("difference", F.round((F.col("reported") - F.col("computed")) / 0.00005) * 0.00005)


def rwa_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly change of the risk-weighted amount per entity, explained by its causes."""
    return cap.rwa_movement(drop_redelivered(read_exposures(spark, base_dir)))


ALLOCATE_PRE_CRM_SQL = MONTH_ROWS_SQL + """, k AS (SELECT *, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k FROM e),
g AS (SELECT *, count(*) OVER (PARTITION BY trim(orig_port_cd), k, orig_crm_amt_hke) AS n FROM k)
SELECT extract_row_id, CASE WHEN k IS NULL OR orig_crm_amt_hke IS NULL THEN 1 ELSE n END AS slice_count,
       orig_crm_amt_hke / CASE WHEN k IS NULL OR orig_crm_amt_hke IS NULL THEN 1 ELSE n END AS orig_crm_trn
FROM g"""

FLAG_DEBT_SECURITIES_SQL = MONTH_ROWS_SQL + """
SELECT extract_row_id, coalesce(CASE WHEN upper(trim(entity)) = 'SZ' THEN trim(fac_typ) = 'AFS' ELSE trim(acct_prod) LIKE 'AFS%' END, false)
FROM e"""

ATTACH_GUARANTORS_SQL = MONTH_ROWS_SQL + """
SELECT extract_row_id, g.guartor_cust_sec_id, g.guartor_name_1 || coalesce(g.guartor_name_2, '') FROM e
LEFT JOIN (SELECT * FROM guarantors QUALIFY row_number() OVER (PARTITION BY coll_acct_id, rec_nbr, chg_pri_nbr, fac_ref
    ORDER BY guartor_cust_sec_id NULLS LAST, guartor_name_1 NULLS LAST, guartor_name_2 NULLS LAST) = 1) g
ON e.coll_acct_id = g.coll_acct_id AND e.coll_rec_nbr = g.rec_nbr AND e.coll_chg_pri_nbr = g.chg_pri_nbr AND e.fac_ref = g.fac_ref"""

RWA_MOVEMENT_SQL = """
WITH e AS (SELECT DISTINCT ON (extract_row_id) * FROM exposure_snapshots WHERE as_of_dt IS NOT NULL),
a AS (SELECT last_day(as_of_dt) AS m, upper(trim(entity)) AS entity, coalesce(nullif(regexp_replace(acct_id, '[ -]', '', 'g'), ''), '') AS k,
             coalesce(sum(appl_crm_amt_hke), 0) AS x, coalesce(sum(risk_weighted_amt_hke), 0) AS r FROM e GROUP BY ALL),
p AS (SELECT last_day(m + INTERVAL 1 DAY) AS m, entity, k, x AS x0, r AS r0 FROM a),
j AS (SELECT m, entity, x, r, x0, r0, CASE WHEN abs(x0) <= 0.005 THEN 0 ELSE (x - x0) * r0 / x0 END AS v FROM a FULL JOIN p USING (m, entity, k))
SELECT m, entity, coalesce(sum(r0), 0), coalesce(sum(r) FILTER (r0 IS NULL), 0), coalesce(sum(-r0) FILTER (r IS NULL), 0),
       coalesce(sum(v) FILTER (r IS NOT NULL AND r0 IS NOT NULL), 0), coalesce(sum(r - r0 - v) FILTER (r IS NOT NULL AND r0 IS NOT NULL), 0),
       coalesce(sum(r), 0)
FROM j WHERE m > (SELECT min(m) FROM a) AND m <= (SELECT max(m) FROM a) GROUP BY m, entity"""
