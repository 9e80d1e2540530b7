"""Ratings, institution downgrade and Basel III monitoring jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import blank_null, clean_code, month_end
from creditlens.operators import capital as cap
from creditlens.operators import institutions as inst
from creditlens.operators import monitoring as mon
from creditlens.operators import ratings as rt
from creditlens.sources.tables import DEFAULT_MONTH, MONTH_ROWS_SQL, month_details, month_exposures, read_table


def _scale(spark, base_dir):
    return F.broadcast(read_table(spark, base_dir, "rating_scale"))


def _issuers(spark, base_dir):
    return rt.issuer_ratings(read_table(spark, base_dir, "agency_ratings"), _scale(spark, base_dir))


def _bonds(spark, base_dir):
    return rt.bond_ratings(read_table(spark, base_dir, "agency_ratings"), _scale(spark, base_dir))


def select_issuer_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issuer notch per customer and currency group."""
    return _issuers(spark, base_dir).select("rm_cust_id", "ccy_group", "notch", "notch_count", "grade_s_p")


def select_bond_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bond notch per bond key."""
    return _bonds(spark, base_dir)


def rated_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    e = cap.attach_capital_attributes(month_exposures(spark, base_dir, month), month_details(spark, base_dir, month))
    return rt.attach_notch(e, _issuers(spark, base_dir), _bonds(spark, base_dir))


def _base(spark, base_dir, month):
    return inst.institution_base(rated_exposures(spark, base_dir, month), _scale(spark, base_dir))


def institution_base(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Main-bank exposures to banks and securities firms with their notch."""
    return _base(spark, base_dir, month).select(
        "extract_row_id", "kind", "ccy_group", "notch", "unrated", "grade", "deleted", "eliminated")


def institution_downgrade(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """EL and RWA of institution exposures today, three notches down and floored at 11."""
    return inst.institution_downgrade(_base(spark, base_dir, month), _scale(spark, base_dir)).select(
        "extract_row_id", "case_no", "notch", "pd", "rw", "el", "rwa")


def institution_report(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, by: str = "group",
                       customers: DataFrame | None = None) -> DataFrame:
    """Institution exposure, RWA and EL per case by group or rated status, with totals.

    ``customers`` (``cust_sec_id``) restricts the report to a list of customers.
    """
    cases = inst.institution_downgrade(_base(spark, base_dir, month), _scale(spark, base_dir))
    if customers is not None:
        listed = customers.select(clean_code("cust_sec_id").alias("_listed")).distinct()
        cases = cases.join(listed, clean_code(cases["cust_sec_id"]) == listed["_listed"], "left_semi")
    return inst.institution_report(cases, by)


def institution_downgrade_report(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Institution RWA and EL today, downgraded and floored, by group."""
    return institution_report(spark, base_dir, month, "group")


def _pre(spark, base_dir, month):
    return mon.pre_crm_fact(month_exposures(spark, base_dir, month))


def pre_crm_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Pre-mitigation exposure table of the month."""
    return _pre(spark, base_dir, month).select("extract_row_id", "balance", "source", "acct_key", "orig_port_cd", "amount")


def residual_maturity(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Residual maturity and placement reason of each pre-mitigation row."""
    return mon.residual_maturity(_pre(spark, base_dir, month), month_end(month)).select(
        "extract_row_id", "maturity_date", "years", "reason")


def _quality(spark, base_dir, month):
    pre = rt.attach_notch(_pre(spark, base_dir, month).withColumn("exp_ref", F.lit(None).cast("string")),
                          _issuers(spark, base_dir), _bonds(spark, base_dir))
    return mon.quality_and_sector(pre)


def quality_and_sector(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Credit quality and sector of each pre-mitigation row."""
    return _quality(spark, base_dir, month).select("extract_row_id", "notch", "quality", "sector")


def _spread_base(spark, base_dir, month):
    return mon.residual_maturity(_quality(spark, base_dir, month), month_end(month))


def spread_risk_by_maturity(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rounded pre-mitigation amounts by maturity band, quality and sector."""
    return mon.spread_risk_by_maturity(_spread_base(spark, base_dir, month))


def spread_risk_tables(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """All credit-spread risk tables (maturity, RW band, currency; all and excluded views)."""
    return mon.spread_risk_tables(_spread_base(spark, base_dir, month))


def cva_disclosure(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Derivative EAD by rated status and the count of counterparties above elimination level 2."""
    r = rated_exposures(spark, base_dir, month).filter(clean_code("port_cd").isin(mon.DERIVATIVE_PORTS))
    d = r.select(
        "cust_sec_id", "elim_lvl", F.col("notch").isNotNull().alias("rated"),
        F.coalesce(F.col("cur_exp_amt_hke"), F.lit(0.0)) + F.coalesce(F.col("potent_exp_amt_hke"), F.lit(0.0)),
    ).toDF("cust_sec_id", "elim_lvl", "rated", "ead")
    return mon.cva_disclosure(d)


def security_selections(ledger_accounts: Sequence[str] = (), repo_accounts: Sequence[str] = ()) -> dict[str, Column]:
    """Selections of the listing by name: products, facilities, repo ports and the caller's ledger accounts.

    A row belongs to ``REPO_LEDGER`` if it, or another row of its exposure reference (``_repo``), is on a repo account.
    """
    product, ledger = clean_code("acct_prod"), clean_code("bal_ogl_acct")
    return {
        "AFS_PRODUCT": product.startswith("AFS"), "HTM_PRODUCT": product.startswith("HTM"), "TRADING_PRODUCT": product.startswith("TRD"),
        "AFS_FACILITY": clean_code("fac_typ") == "AFS", "REPO_PORT": clean_code("port_cd").isin("B16", "B17"),
        **{f"LEDGER_{x}": ledger == x for x in ledger_accounts}, **({"REPO_LEDGER": F.col("_repo")} if repo_accounts else {}),
    }


def debt_security_listing(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, ledger_accounts: Sequence[str] = (),
                          repo_accounts: Sequence[str] = ()) -> DataFrame:
    """Debt securities by selection with control totals, then securities no selection caught.

    Each row is tagged with every selection it meets (``explode``); listed
    rows and their control totals come from one plan.  Securities (AFS
    product or facility) that no selection caught are listed as
    ``UNSELECTED``.  ``row_type`` is ``ROW`` for listed rows and ``TOTAL``
    for a selection's control total.  Which ledger accounts hold securities
    or repos depends on the bank's chart of accounts, so callers name them.
    """
    e = cap.attach_capital_attributes(month_exposures(spark, base_dir, month), month_details(spark, base_dir, month))
    if repo_accounts:
        own = F.coalesce(clean_code("bal_ogl_acct").isin(*repo_accounts), F.lit(False))
        legs = e.filter(own).select(blank_null("exp_ref").alias("_ref")).filter("_ref is not null").distinct()
        e = e.join(legs, clean_code(e["exp_ref"]) == legs["_ref"], "left").withColumn("_repo", own | F.col("_ref").isNotNull())
    tags = F.filter(F.array(*[F.when(F.coalesce(condition, F.lit(False)), F.lit(name))
                              for name, condition in security_selections(ledger_accounts, repo_accounts).items()]), lambda x: x.isNotNull())
    security = F.coalesce(clean_code("acct_prod").startswith("AFS") | (clean_code("fac_typ") == "AFS"), F.lit(False))
    tagged = e.withColumn("_tags", tags).withColumn(
        "_tags", F.when((F.size("_tags") == 0) & security, F.array(F.lit("UNSELECTED"))).otherwise(F.col("_tags")))
    rows = tagged.select(
        F.explode("_tags").alias("selection"), "extract_row_id", clean_code("acct_id").alias("acct_id"),
        clean_code("port_cd").alias("port_cd"), clean_code("acct_prod").alias("acct_prod"), "bal_ogl_acct",
        "appl_crm_amt_hke", "risk_weighted_amt_hke",
    )
    totals = rows.groupBy("selection").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("appl_crm_amt_hke").alias("appl_crm_amt_hke"),
        F.sum("risk_weighted_amt_hke").alias("risk_weighted_amt_hke"))
    listed = rows.withColumn("row_type", F.lit("ROW")).withColumn("row_count", F.lit(1).cast("long"))
    totals = totals.select("selection", F.lit("TOTAL").alias("row_type"), F.col("_n").alias("row_count"),
                           "appl_crm_amt_hke", "risk_weighted_amt_hke")
    return listed.unionByName(totals, allowMissingColumns=True).select(
        "selection", "row_type", "extract_row_id", "acct_id", "port_cd", "acct_prod", "bal_ogl_acct", "row_count",
        "appl_crm_amt_hke", "risk_weighted_amt_hke")


PRE_CRM_FACT_SQL = MONTH_ROWS_SQL + """, b AS (SELECT *, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, trim(orig_port_cd) AS o, trim(port_cd) AS p,
    CASE WHEN regexp_full_match(trim(port_cd), 'B1[0-8]') THEN 'DERIV' WHEN trim(port_cd) LIKE 'B%' THEN 'OFF' ELSE 'ON' END AS balance,
    CASE WHEN trim(orig_port_cd) = 'IX' THEN 'MORTGAGE' ELSE 'SYSTEM' END AS source FROM e)
SELECT extract_row_id, balance, source, k, o, CASE balance WHEN 'ON' THEN orig_crm_amt_hke WHEN 'OFF' THEN orig_crm_amt_hke * ccf / 100 END FROM b
QUALIFY source = 'MORTGAGE' OR k IS NULL OR row_number() OVER (PARTITION BY source, balance, k, o ORDER BY extract_row_id) = 1"""
