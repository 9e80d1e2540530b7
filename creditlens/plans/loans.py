"""Loan book jobs: loan fact, NPL ratios and report, watch-list checks, affordability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, month_end, upper_code
from creditlens.operators import capital as cap
from creditlens.operators import loans as ln
from creditlens.operators.affordability import current_affordability as current
from creditlens.sources.landing import write_month
from creditlens.sources.tables import DEFAULT_MONTH, month_allocations, month_of, read_exposures, read_table


def _loans(spark, base_dir, month):
    return month_of(read_table(spark, base_dir, "loan_accounts"), month)


def _watch(spark, base_dir, month):
    return month_of(read_table(spark, base_dir, "watchlist"), month)


def loan_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The month's loan fact as a plan (not stored)."""
    return ln.build_loan_fact(_loans(spark, base_dir, month), _watch(spark, base_dir, month))


def build_loan_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Build and store the month's loan fact (partition report_month=M); returns the stored rows."""
    return write_month(spark, base_dir, "loan_fact", loan_fact(spark, base_dir, month), month, replace=True)


def npl_ratio_by_bu(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """NPL ratio per business unit and for retail, mortgage and total groups."""
    return ln.npl_ratios(loan_fact(spark, base_dir, month))


def npl_report(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Principal and collateral by BU and classified status with totals."""
    coll = cap.collateral_by_type(month_allocations(spark, base_dir, month))
    return ln.npl_report(loan_fact(spark, base_dir, month), coll)


def npl_report_views(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, apart: Sequence[str] = ()) -> DataFrame:
    """The report on non-performing loans for the whole book and for its wholesale and retail parts.

    ``apart`` lists customers that one wholesale view leaves out.
    """
    coll = cap.collateral_by_type(month_allocations(spark, base_dir, month))
    return ln.npl_views(loan_fact(spark, base_dir, month), coll, apart)


def wholesale_watch_match(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Watch-list match of each non-retail loan of the month."""
    return ln.wholesale_watch_match(_loans(spark, base_dir, month), _watch(spark, base_dir, month))


def unmatched_watchlist(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Watch-list entries matching no loan of the month."""
    return ln.unmatched_watchlist(_watch(spark, base_dir, month), _loans(spark, base_dir, month))


def retail_loan_exclusions(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Product group, delete reason and unsecured flag of each retail loan."""
    return ln.retail_loan_exclusions(_loans(spark, base_dir, month))


def loan_affordability(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """DSR, income and bureau score of each card and personal-loan account."""
    return ln.loan_affordability(_loans(spark, base_dir, month), read_table(spark, base_dir, "card_applications"))


def current_affordability(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Affordability of each card and personal-loan account from its application, credit line and manual overrides."""
    entries = read_table(spark, base_dir, "supplements")
    kind = lambda name: entries.where(F.col(name).isNotNull()).select("entry_id", f"{name}.*")
    return current(_loans(spark, base_dir, month), loan_affordability(spark, base_dir, month), kind("predictors"), kind("affordability"), month_end(month))


def account_month_gaps_loans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months present and missing per loan account across the whole book."""
    l = read_table(spark, base_dir, "loan_accounts").withColumn("acct_key", acct_key("acct_id")).filter(
        F.col("acct_key").isNotNull())
    return ln.month_gaps(l, ["acct_key"], F.col("report_month")).select(
        "acct_key", "first_month", "last_month", "months_present", "months_missing", "row_count")


def account_month_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months present and missing per (entity, account) across the exposure extract."""
    e = read_exposures(spark, base_dir).filter(F.col("as_of_dt").isNotNull()).select(
        upper_code("entity").alias("entity"), acct_key("acct_id").alias("acct_key"), "as_of_dt",
    ).filter(F.col("acct_key").isNotNull())
    return ln.month_gaps(e, ["entity", "acct_key"], F.trunc(F.to_date("as_of_dt"), "month")).select(
        "entity", "acct_key", "first_month", "last_month", "months_present", "months_missing")


def delinquency_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly moves between delinquency buckets across the whole retail book."""
    return ln.delinquency_roll_rates(read_table(spark, base_dir, "loan_accounts"))


ACCOUNT_MONTH_GAPS_SQL = """
SELECT nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, min(report_month), max(report_month), count(DISTINCT report_month),
       date_diff('month', min(report_month), max(report_month)) + 1 - count(DISTINCT report_month), count(*)
FROM loan_accounts WHERE k IS NOT NULL GROUP BY k"""

ACCOUNT_MONTH_COVERAGE_SQL = """
SELECT upper(trim(entity)) AS entity, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, min(date_trunc('month', as_of_dt))::DATE, max(date_trunc('month', as_of_dt))::DATE,
       count(DISTINCT date_trunc('month', as_of_dt)) AS n, date_diff('month', min(as_of_dt), max(as_of_dt)) + 1 - n
FROM exposure_snapshots WHERE as_of_dt IS NOT NULL AND k IS NOT NULL GROUP BY ALL"""

DELINQUENCY_ROLL_RATES_SQL = """
WITH a AS (SELECT last_day(report_month) AS m, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, coalesce(nullif(upper(trim(delq_bucket)), ''), 'UNKNOWN') AS b,
                  trim(prod_typ) AS p, coalesce(prin_hke, 0) AS x FROM loan_accounts WHERE trim(book) = 'PBG' AND k IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY last_day(report_month), nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') ORDER BY loan_row_id) = 1),
j AS (SELECT a.m, a.p, a.b, coalesce(n.b, 'GONE') AS t, a.x FROM a LEFT JOIN a n ON n.k = a.k AND n.m = last_day(a.m + INTERVAL 1 DAY)
      WHERE a.m < (SELECT max(m) FROM a))
SELECT m, p, b, t, count(*), sum(x), count(*) / sum(count(*)) OVER (PARTITION BY m, p, b) FROM j GROUP BY m, p, b, t"""

RETAIL_LOAN_EXCLUSIONS_SQL = """
WITH l AS (SELECT *, CASE WHEN staff_ind = 'Y' OR prod_typ = 'STAFF' THEN 'STAFF' WHEN upper(trim(on_off_ind)) = 'OFF' THEN 'OFF_BALANCE'
                          WHEN prin_hke IS NULL OR prin_hke <= 0 THEN 'NON_POSITIVE' WHEN collection_ind = 'Y' THEN 'COLLECTION' END AS reason
           FROM loan_accounts WHERE book = 'PBG' AND report_month = DATE '2014-12-31')
SELECT loan_row_id, acct_id, CASE WHEN prod_typ IN ('CARD', 'MORT', 'PIL', 'TAXI') THEN prod_typ ELSE 'OTHER' END, reason,
       coalesce(prod_typ = 'PIL', false) AND reason IS NULL FROM l"""

UNMATCHED_WATCHLIST_SQL = """
WITH l AS (SELECT trim(cust_sec_id) AS c, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k FROM loan_accounts WHERE report_month = DATE '2014-12-31')
SELECT list_row_id, cust_sec_id, acct_id, name, loan_class_cd, orig_bu_new FROM watchlist w
WHERE report_month = DATE '2014-12-31' AND (trim(cust_sec_id) <> '' OR trim(acct_id) <> '')
AND NOT EXISTS (SELECT 1 FROM l WHERE l.c = trim(w.cust_sec_id) AND l.c <> '') AND NOT EXISTS (SELECT 1 FROM l WHERE l.k = nullif(regexp_replace(w.acct_id, '[ -]', '', 'g'), ''))"""


CURRENT_AFFORDABILITY_SQL = """
WITH l AS (SELECT loan_row_id, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, ltrim(trim(napsref), '0') AS app,
                  CASE WHEN regexp_full_match(trim(dsr_text), '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN trim(dsr_text)::DOUBLE END AS dsr
           FROM loan_accounts WHERE report_month = DATE '2014-12-31' AND trim(napsref) <> ''),
a AS (SELECT ltrim(trim(napsref), '0') AS app, coalesce(apr_inc, ade_inc) AS income, bureau_score FROM card_applications
      QUALIFY row_number() OVER (PARTITION BY ltrim(trim(napsref), '0') ORDER BY napsref) = 1),
p AS (SELECT ltrim(trim(predictors.napsref), '0') AS app, predictors.tenor AS tenor FROM supplements WHERE predictors IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ltrim(trim(predictors.napsref), '0') ORDER BY entry_id DESC) = 1),
u AS (SELECT nullif(regexp_replace(affordability.acct_id, '[ -]', '', 'g'), '') AS k, upper(trim(affordability."source")) AS s, affordability AS f FROM supplements
      WHERE affordability.entered_on <= DATE '2014-12-31'
      QUALIFY row_number() OVER (PARTITION BY k, s ORDER BY affordability.entered_on DESC, entry_id DESC) = 1),
j AS (SELECT l.loan_row_id, l.dsr, p.tenor, a.income, a.bureau_score, c.k IS NOT NULL AS credit, c.f AS c, m.f AS m FROM l LEFT JOIN a ON a.app = l.app
      LEFT JOIN p ON p.app = l.app LEFT JOIN u c ON c.k = l.k AND c.s = 'CREDIT_LINE' LEFT JOIN u m ON m.k = l.k AND m.s = 'MANUAL')
SELECT loan_row_id, coalesce(m.dsr, CASE WHEN credit THEN c.dsr ELSE dsr END) AS d, coalesce(m.tenor, CASE WHEN credit THEN c.tenor ELSE tenor END),
       coalesce(m.income, CASE WHEN credit THEN c.income ELSE income END), coalesce(m.bureau_score, CASE WHEN credit THEN c.bureau_score ELSE bureau_score END),
       CASE WHEN d IS NULL THEN NULL WHEN m.dsr IS NOT NULL THEN 'MANUAL' WHEN credit THEN 'CREDIT_LINE' ELSE 'APPLICATION' END FROM j"""
