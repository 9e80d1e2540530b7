"""Stress-test jobs: segments, per-segment projections, the combined mart and its reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, clean_code, month_end
from creditlens.functions.lineage import materialised
from creditlens.operators import capital as cap
from creditlens.operators import ratings as rt
from creditlens.operators import stress as st
from creditlens.plans.book import BOOK_KEY, LOAN_CLASSES, capital_book, scopes, sheet_exposure_attributes
from creditlens.sources import sheets
from creditlens.sources.parameters import effective_parameters, parameter_row, with_parameters
from creditlens.sources.tables import (
    DEFAULT_MONTH, MONTH_ROWS_SQL, by_month, exposure_months, month_allocations, month_details, month_exposures, month_of, read_table,
)


def params(spark: SparkSession, base_dir: str, run: str = "ST", month=DEFAULT_MONTH) -> DataFrame:
    """Parameters in force for the run at the month end, or at each month end of the extract (no month).

    The sheet has a few hundred lines at any size of the book, so they are read once and travel with the plan, in one
    partition: nothing that the segments derive from them needs a shuffle.
    """
    days = month_end(month) if month else spark.createDataFrame([(x,) for x in exposure_months(spark, base_dir)], "report_month date")
    found = effective_parameters(read_table(spark, base_dir, "scenario_parameters"), run, days)
    return spark.createDataFrame(found.collect(), found.schema).coalesce(1)


def segmented(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The month's exposures as delivered, with capital detail, asset class, account key and segment."""
    e = cap.attach_capital_attributes(month_exposures(spark, base_dir, month), month_details(spark, base_dir, month))
    return st.stress_segments(cap.asset_class(e).withColumn("acct_key", acct_key("acct_id")))


def stress_segments(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Exactly one stress segment per exposure row of the month."""
    return segmented(spark, base_dir, month).select("extract_row_id", "cls", "segment")


def stress_passthrough(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Sovereign and past-due values repeated in every scenario."""
    return st.stress_passthrough(segmented(spark, base_dir, month))


def stress_cash(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Cash exposures grown by the scenario's loan growth."""
    return st.stress_cash(segmented(spark, base_dir, month), params(spark, base_dir, run, month))


def stress_derivatives(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Derivative exposures scaled and split into performing and non-performing parts."""
    return st.stress_derivatives(segmented(spark, base_dir, month), params(spark, base_dir, run, month))


def stress_other_loans(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Impairment kernel per business-unit segment for other loans."""
    return st.stress_other_loans(segmented(spark, base_dir, month), params(spark, base_dir, run, month))


def _collateral(spark, base_dir, month):
    return cap.account_collateral(month_allocations(spark, base_dir, month))


def mortgage_ltv(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Collateral value and LTV of each mortgage (port IX) row."""
    e = month_exposures(spark, base_dir, month).withColumn("acct_key", acct_key("acct_id")).filter(
        clean_code("port_cd") == "IX")
    return st.mortgage_ltv(e, _collateral(spark, base_dir, month)).select(
        "extract_row_id", "acct_key", "crm", "cmv", "cmv_imputed", "ltv")


def _mortgages(spark, base_dir, month):
    seg = segmented(spark, base_dir, month).filter(F.col("segment") == "MORTGAGE")
    return st.mortgage_ltv(seg, _collateral(spark, base_dir, month))


def stress_mortgages(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Residential mortgages under shocked collateral values."""
    return st.stress_mortgages(_mortgages(spark, base_dir, month), params(spark, base_dir, run, month))


def _loans(spark, base_dir, month):
    return month_of(read_table(spark, base_dir, "loan_accounts"), month)


def stress_unsecured(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Personal unsecured loans by delinquency bucket per scenario."""
    return st.stress_unsecured(_loans(spark, base_dir, month), params(spark, base_dir, "ST", month))


def migrate_delinquency(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Accounts moved between delinquency buckets per DSR band (exact quotas)."""
    return st.migration_counts(st.migrate_delinquency(_loans(spark, base_dir, month)))


def _taxi(spark, base_dir, month):
    shocks = sheets.taxi_shock_table(read_table(spark, base_dir, "sheet_rows"))
    return st.stress_taxi(_loans(spark, base_dir, month), shocks)


def stress_taxi(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Eligible and defaulted taxi loans and booked allowance per scenario."""
    return st.taxi_summary(_taxi(spark, base_dir, month))


def rated(spark: SparkSession, base_dir: str, banks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exposures with their rating notch, and the rating scale."""
    ratings = read_table(spark, base_dir, "agency_ratings")
    scale = F.broadcast(read_table(spark, base_dir, "rating_scale"))
    return rt.attach_notch(banks, rt.issuer_ratings(ratings, scale), rt.bond_ratings(ratings, scale)), scale


def stress_banks(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Bank and securities-firm exposures under scenario notch downgrades."""
    banks, scale = rated(spark, base_dir, segmented(spark, base_dir, month).filter(F.col("segment") == "BANK"))
    return st.stress_banks(banks, params(spark, base_dir, run, month), scale)


#: Columns of the book that reports on the mart use.
MART_KEYS = [*BOOK_KEY, "segment", "cls", "ind_bus_unit", "bu_group", "in_consolidated", "in_solo", "crm_actual", "rwa_actual"]


#: What the segments' formulas, tags and reports read; nothing else is kept.
BOOK_COLUMNS = [
    *MART_KEYS, "entity", "acct_id", "acct_key", "acct_prod", "coll_acct_id", "curr_cd", "country_cd", "cust_sec_id", "exp_ref", "icaap_bus_unit",
    "orig_port_cd", "port_cd", "short_term_claim_ind", "orig_crm_amt_hke", "appl_crm_amt_hke", "appl_risk_weight", "risk_weighted_amt_hke", "ccf",
    "cur_exp_amt_hke", "potent_exp_amt_hke", "orig_ltv_ratio", "cur_ltv_ratio", "is_afs",
]


def segmented_book(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The capital book with today's amounts and one stress segment per row, computed once for all segments.

    Formulas that look at the supplied business unit get the derived one, which every row has.
    """
    book = capital_book(spark, base_dir, month)
    book = book.withColumns({"icaap_bus_unit": F.col("ind_bus_unit"), "crm_actual": F.col("appl_crm_amt_hke"),
                             "rwa_actual": F.col("risk_weighted_amt_hke"), "segment": st.segment_of(F.col("cls"))})
    return materialised(cap.flag_debt_securities(book).select(*BOOK_COLUMNS, *by_month(book)))


def stress_mart(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST", keep=(), book: DataFrame | None = None) -> DataFrame:
    """All rows of the capital book x four scenarios in one long mart, with the attributes that reports use.

    The book is computed once; each segment then takes its rows, joins parameters and prices them without another shuffle
    of the book, and keeps its attributes, so nothing is joined back. Exception rows keep null measures.

    Without a month, the mart holds all months of the extract, each under the parameters in force at its end. ``book`` is the
    month's ``segmented_book``, if it is at hand.
    """
    book, p = book or segmented_book(spark, base_dir, month), params(spark, base_dir, run, month)
    keys = [*MART_KEYS, *by_month(book), *keep]
    rows = lambda *names: book.filter(F.col("segment").isin(*names))
    banks, scale = rated(spark, base_dir, rows("BANK"))
    mortgages = st.mortgage_ltv(rows("MORTGAGE"), _collateral(spark, base_dir, month)).withColumn("_f", st.ccf_factor(True))
    parts = [
        st.to_mart(st.stress_passthrough(rows("SOVEREIGN", "PAST_DUE"), [x for x in keys if x != "segment"]), keys),
        st.to_mart(st.stress_cash(rows("CASH"), p, keys), keys),
        st.to_mart(st.stress_banks(banks, p, scale, keys), keys),
        st.to_mart(st.stress_mortgages(mortgages, p, [*keys, "_f"]), keys, F.col("crm") * F.col("_f")),
        st.to_mart(st.stress_derivatives(rows("DERIVATIVE"), p, keys), keys, F.col("crm")),
        st.to_mart(st.stress_loan_book(rows("OTHER_LOAN"), p, keys), keys),
        st.to_mart(st.with_scenarios(rows("EXCEPTION")), keys),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("run", F.lit(run))


def stress_report(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Actual and stressed CRM, EAD, RWA, IA and NPL splits by scope, asset class, BU group and scenario.

    One aggregate over the mart; every scope a row belongs to is an
    ``explode`` of at most two labels.
    """
    return report(stress_mart(spark, base_dir, month, run))


def report(mart: DataFrame, by=("cls", "bu_group")) -> DataFrame:
    m = mart.withColumn("scope", F.explode(scopes()))
    sums = [F.sum(c).alias(c) for c in ["crm_actual", "rwa_actual", *st.MART_MEASURES]]
    g = m.groupBy("scope", *by, "scenario").agg(F.count(F.lit(1)).alias("rows"), *sums)
    return g.withColumn("rwa_total", F.coalesce("rwa", F.lit(0.0)) + F.coalesce("rwa_npl", F.lit(0.0)))


def stress_trend(spark: SparkSession, base_dir: str, run: str = "ST") -> DataFrame:
    """Today's and stressed amounts of every month of the book by scope, class and scenario, from one mart of all months."""
    found = report(stress_mart(spark, base_dir, None, run), ("report_month", "cls"))
    return found.select(
        F.col("report_month").alias("month"), "scope", "cls", "scenario", F.col("crm_actual").alias("actual_crm"), F.col("rwa_actual").alias("actual_rwa"),
        "crm", "ead", "ia", "rwa_total")


def row_name():
    """One name for a row of the book: its row id, or its place in a sheet."""
    return F.concat_ws("-", "extract_row_id", "upload_id", "line_no", "part")


def run_stress_test(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The regular stress mart plus unsecured-loan and taxi add-on rows (long form)."""
    mart = stress_mart(spark, base_dir, month, "ST").select(
        "source", row_name().alias("row_id"), "scenario", "segment", "cls", "bu_group", *st.MART_MEASURES)
    loans = _loans(spark, base_dir, month)
    moved = st.migrate_delinquency(loans).select("loan_row_id", F.col("to_bucket").alias("_migrated"))
    pul_in = loans.join(moved, "loan_row_id", "left").withColumn(
        "delq_bucket", F.coalesce(F.col("_migrated"), F.col("delq_bucket")))
    pul = st.stress_unsecured(pul_in, params(spark, base_dir, "ST", month)).select(
        F.lit("PUL").alias("source"), F.col("loan_row_id").cast("string").alias("row_id"), "scenario", F.lit("PUL").alias("segment"),
        F.lit("09").alias("cls"), F.lit("PBG").alias("bu_group"), "crm", "ead", F.lit(None).cast("double").alias("rwa"),
        "crm_npl", F.lit(None).cast("double").alias("ia"), "ead_npl", F.lit(None).cast("double").alias("rwa_npl"), "ca",
        F.lit(None).cast("double").alias("el"))
    taxi = _taxi(spark, base_dir, month).select(
        F.lit("TAXI").alias("source"), F.col("loan_row_id").cast("string").alias("row_id"), "scenario", F.lit("TAXI").alias("segment"),
        F.lit("09").alias("cls"), F.lit("PBG").alias("bu_group"), "crm", F.col("crm").alias("ead"), "rwa",
        F.lit(None).cast("double").alias("crm_npl"), "ia", F.lit(None).cast("double").alias("ead_npl"),
        F.lit(None).cast("double").alias("rwa_npl"), F.lit(None).cast("double").alias("ca"),
        F.lit(None).cast("double").alias("el"))
    return mart.unionByName(pul).unionByName(taxi)


def run_icaap_stress(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The capital-adequacy stress: the mart under the ICAAP parameters, without add-ons."""
    return stress_mart(spark, base_dir, month, "ICAAP").select(
        *BOOK_KEY, "scenario", "segment", "cls", "bu_group", *st.MART_MEASURES)


def stress_branch_view(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Host-regulator mart of the overseas branch: loans under the branch's own parameters, all other rows as today.

    Off balance, the non-performing amounts and the allowance count at the credit conversion factor, as the exposure does.
    """
    branch = sheet_exposure_attributes(spark, base_dir).filter(F.col("source") == "BRANCH")
    p = parameter_row(params(spark, base_dir, "ST", month), {
        "g": ("ALL", "LOAN_GROWTH"), "npl": ("IBG_SGP", "NPL"), "nplbase": ("IBG_SGP", "NPLBASE"), "nplcov": ("IBG_SGP", "NPLCOV"),
        "lgd": ("IBG_SGP", "LGD"), "yoy": ("HK", "PROPERTY_PRICE_YOY"), "cut": ("HK", "PROPERTY_COLL_HAIRCUT")}, base_only={"nplbase"})
    rows, f = with_parameters(st.with_scenarios(branch), p), F.col("ccf_factor")
    grown = F.col("crm") * (1 + F.col("g"))
    k = st.impairment(grown, F.col("nplbase") + F.col("npl"), F.col("nplcov") * (1 + F.col("yoy")) * (1 - F.col("cut")), F.col("lgd"))
    loan = F.col("cls").isin(*LOAN_CLASSES)
    hit = loan & (F.col("scenario") > 0)
    crm = F.when(hit, k["crm"]).when(loan, grown).otherwise(F.col("crm"))
    return rows.select(
        "upload_id", "line_no", "scenario", "port_cd", "cls", crm.alias("crm"), (crm * f).alias("ead"),
        F.when(hit, k["crm_npl"]).alias("crm_npl"), *[F.when(hit, k[c] * f).alias(c) for c in ("ia", "ead_npl")],
        F.when(loan, crm * F.col("risk_weight") / 100.0 * f).otherwise(F.col("rwa")).alias("rwa"),
        F.when(hit, k["rwa_npl"] * f).alias("rwa_npl"),
    )


def slice_check(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, unit: str = "TSY",
                segment: str = "BANK") -> DataFrame:
    """Severe-scenario RWA of one slice of the mart (default: treasury-booked banks, solo)."""
    m = stress_mart(spark, base_dir, month).filter(
        (F.col("scenario") == 3) & (F.col("segment") == segment) & (F.col("ind_bus_unit") == unit) & F.col("in_solo"))
    return m.agg(F.lit(f"{segment}/{unit}/SOLO").alias("slice"), F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("rwa"), F.lit(0.0)).alias("rwa_severe"),
                 F.coalesce(F.sum("rwa_npl"), F.lit(0.0)).alias("rwa_npl_severe"))


MORTGAGE_LTV_SQL = MONTH_ROWS_SQL + """, c AS (SELECT nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, sum(allocated_cmv_hke) AS a, sum(residual_cmv_hke) AS r FROM collateral_allocations
    WHERE as_of_dt >= TIMESTAMP '2014-12-01' AND as_of_dt < TIMESTAMP '2015-01-01' GROUP BY k),
v AS (SELECT k, CASE WHEN a IS NOT NULL OR r IS NOT NULL THEN coalesce(a, 0) + coalesce(r, 0) END AS v FROM c WHERE k IS NOT NULL),
m AS (SELECT extract_row_id, nullif(regexp_replace(acct_id, '[ -]', '', 'g'), '') AS k, appl_crm_amt_hke AS crm, orig_ltv_ratio, cur_ltv_ratio FROM e WHERE trim(port_cd) = 'IX'),
j AS (SELECT m.*, coalesce(v, 0) = 0 AS imputed, CASE WHEN coalesce(v, 0) <> 0 THEN v WHEN orig_ltv_ratio <> 0 THEN crm / (orig_ltv_ratio / 100) END AS cmv
      FROM m LEFT JOIN v ON m.k = v.k)
SELECT extract_row_id, k, crm, cmv, imputed, CASE WHEN cmv <> 0 THEN crm / cmv * 100 ELSE cur_ltv_ratio END FROM j"""
