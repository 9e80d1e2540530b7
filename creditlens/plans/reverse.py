"""Reverse stress test and recovery plan jobs.

"Reverse" stress applies supplied severe parameters forwards per segment:
mortgages with an absolute NPL rate and the local property discount,
property, mainland and other loans with per-segment growth, NPL rate,
coverage and LGD; banks and derivatives reuse the regular formulas under
the run's own parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, clean_code, upper_code
from creditlens.operators import stress as st
from creditlens.plans import stress as stress_jobs
from creditlens.plans.book import BOOK_KEY, scopes
from creditlens.sources import landing, sheets
from creditlens.sources.parameters import parameter_row, segment_parameters, with_parameters
from creditlens.sources.tables import DEFAULT_MONTH, month_exposures, read_table

#: Lines of the industry list that stand for property investment and development.
PROPERTY_LINES = ["B1a", "B1b", "B1c", "B1d", "B2a", "B2b", "B2c", "B2d"]
# Business units that only grow in the reverse stress (no impairment).
GROW_ONLY_UNITS = ["CONSOL ADJ", "OFD", "RAM"]
LOAN_SEGMENTS = {"PROPERTY": "HK_PRTY_INV_DEV", "MAINLAND": "ALL_NBMCE", "OTHER": "ALL_CUST_LOAN"}


def property_list(accounts: DataFrame) -> DataFrame:
    """Distinct account keys of the industry list's property lines.

    Hire-purchase lines carry a shortened id; the full one is ``01``, the product and the id.
    """
    own = acct_key("acct_id")
    full = F.when(upper_code("appl_cd") == "HP", F.concat(F.lit("01"), clean_code("acct_prod"), own)).otherwise(own)
    return accounts.filter(clean_code("map_row").isin(PROPERTY_LINES)).select(full.alias("acct_key")).filter("acct_key is not null").distinct()


def tag(exposures: DataFrame, mainland: DataFrame, properties: DataFrame) -> DataFrame:
    """Mainland, property and original-mortgage flags by account (``acct_key``)."""
    listed = mainland.filter("nbmce").select(F.col("acct_key").alias("_nk"))
    held = properties.select(F.col("acct_key").alias("_pk"))
    t = exposures.join(listed, exposures["acct_key"] == listed["_nk"], "left").join(held, exposures["acct_key"] == held["_pk"], "left")
    return t.withColumns({
        "nbmce": F.col("_nk").isNotNull(), "prty_inv_dev": F.col("_pk").isNotNull(),
        "orig_ix": F.coalesce(clean_code("orig_port_cd") == "IX", F.lit(False)),
    }).drop("_nk", "_pk")


def _tagged(spark: SparkSession, base_dir: str, exposures: DataFrame) -> DataFrame:
    mainland = sheets.mainland_list(read_table(spark, base_dir, "sheet_rows"))
    return tag(exposures, mainland, property_list(read_table(spark, base_dir, "property_accounts")))


def tag_property(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Property and original-mortgage flags of each exposure, then the listed accounts that match none.

    An unmatched account has no ``extract_row_id`` and ``matched`` false.
    """
    e = month_exposures(spark, base_dir, month).withColumn("acct_key", acct_key("acct_id"))
    found = _tagged(spark, base_dir, e).select("extract_row_id", "acct_key", "prty_inv_dev", "orig_ix", F.lit(True).alias("matched"))
    rest = property_list(read_table(spark, base_dir, "property_accounts")).join(e.select("acct_key"), "acct_key", "left_anti")
    return found.unionByName(rest.withColumn("matched", F.lit(False)), allowMissingColumns=True)


def reverse_segment():
    cls = F.col("cls")
    t = lambda c: F.coalesce(c, F.lit(False))
    return (
        F.when(F.col("orig_ix") & F.coalesce(upper_code("entity") != "SZ", F.lit(True)), "RML")
        .when(F.col("prty_inv_dev"), "PROPERTY")
        .when(t(cls.isin("04", "05")), "BANK")
        .when(t(cls == "14"), "DERIVATIVE")
        .when(F.col("nbmce") & ~F.col("is_afs"), "MAINLAND")
        .when(t(cls.isin("12", "13")), "PAST_DUE")
        .otherwise("OTHER")
    )


def _segmented(spark, base_dir, month, book=None):
    """The capital book, computed once, with its tags and reverse-stress segment."""
    return _tagged(spark, base_dir, book or stress_jobs.segmented_book(spark, base_dir, month)).withColumn("rev_segment", reverse_segment())


def reverse_segments(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Reverse-stress segment of each exposure row (first match)."""
    return _segmented(spark, base_dir, month).select(*BOOK_KEY, "cls", "rev_segment")


def _measures(hit, grown, k: dict, f) -> list:
    """Result columns: grown values, or the impairment formulas where ``hit``; all but exposures at the conversion factor."""
    growth, weight = 1 + F.col("g"), F.col("appl_risk_weight") / 100.0
    crm = F.when(hit, k["crm"]).otherwise(grown)
    return [
        crm.alias("crm"), (crm * f).alias("ead"),
        F.when(hit, crm * weight * f).otherwise(F.col("risk_weighted_amt_hke") * growth).alias("rwa"),
        F.when(hit, k["crm_npl"]).alias("crm_npl"), *[F.when(hit, k[c] * f).alias(c) for c in ("ia", "ead_npl", "rwa_npl")],
        F.when(hit, k["secured"] * f).alias("ead_npl_secured"), F.when(hit, (k["clean"] - k["ia"]) * f).alias("ead_npl_clean"),
    ]


def stress_reverse_mortgages(rows: DataFrame, p: DataFrame, collateral: DataFrame, keep=st.ROW) -> DataFrame:
    """Mortgages with an absolute non-performing rate and coverage from the discounted collateral."""
    pr = parameter_row(p, {"g": ("HK_RML", "LOAN_GROWTH"), "n": ("HK_RML", "NPL"), "lgd": ("HK_RML", "LGD"),
                           "yoy": ("HK", "PROPERTY_PRICE_YOY"), "cut": ("HK", "PROPERTY_COLL_HAIRCUT")})
    rows = with_parameters(st.with_scenarios(st.mortgage_ltv(rows, collateral).withColumnRenamed("ltv", "ltv0")), pr)
    d, grown = (1 + F.col("yoy")) * (1 - F.col("cut")), F.col("appl_crm_amt_hke") * (1 + F.col("g"))
    known = F.try_divide(F.col("ltv0"), d)
    ltv = F.when(known != 0, known).otherwise(F.try_divide(grown, F.col("cmv") * (1 + F.col("g")) * d) * 100)
    coverage = F.when(ltv != 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(F.lit(100.0), ltv)))).otherwise(0.0)
    hit = (F.col("scenario") > 0) & F.coalesce(upper_code("icaap_bus_unit") != "CONSOL ADJ", F.lit(True))
    return rows.select(*keep, "scenario", *_measures(hit, grown, st.impairment(grown, F.col("n"), coverage, F.col("lgd")), st.ccf_factor(True)))


def stress_reverse_loans(rows: DataFrame, p: DataFrame, keep=st.ROW) -> DataFrame:
    """Property, mainland and other loans, each under the parameters of its segment (one join on segment and scenario)."""
    names = F.create_map(*[F.lit(x) for pair in LOAN_SEGMENTS.items() for x in pair])
    own = segment_parameters(p, {"g": "LOAN_GROWTH", "n": "NPL", "c": "NPLCOV", "lgd": "LGD"}).withColumnRenamed("segment", "_key")
    rows = rows.withColumn("_key", F.try_element_at(names, F.col("rev_segment"))).filter("_key is not null")
    rows = with_parameters(st.with_scenarios(rows), own, "_key")
    grown = F.col("appl_crm_amt_hke") * (1 + F.col("g"))
    hit = (F.col("scenario") > 0) & ~F.coalesce(upper_code("icaap_bus_unit").isin(GROW_ONLY_UNITS), F.lit(False))
    return rows.select(*keep, "scenario", *_measures(hit, grown, st.impairment(grown, F.col("n"), F.col("c"), F.col("lgd")), st.ccf_factor(True)))


def reverse_mortgages(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "RST") -> DataFrame:
    """Mortgages under the reverse-stress parameters (absolute NPL rate, local discount)."""
    rows = _segmented(spark, base_dir, month).filter(F.col("rev_segment") == "RML")
    return stress_reverse_mortgages(rows, stress_jobs.params(spark, base_dir, run, month), stress_jobs._collateral(spark, base_dir, month), BOOK_KEY)


def reverse_loans(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "RST") -> DataFrame:
    """Property, mainland and other loans under per-segment reverse-stress parameters."""
    return stress_reverse_loans(_segmented(spark, base_dir, month), stress_jobs.params(spark, base_dir, run, month), [*BOOK_KEY, "rev_segment"])


MEASURES = ["crm", "ead", "rwa", "crm_npl", "ia", "ead_npl", "rwa_npl", "el", "ead_npl_secured", "ead_npl_clean"]


def reverse_mart(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "RST", book: DataFrame | None = None) -> DataFrame:
    """All segments of the tagged book under one run's parameters, long form, with the attributes of the reports.

    ``book`` is the month's ``segmented_book``, if it is at hand.
    """
    t, p = _segmented(spark, base_dir, month, book), stress_jobs.params(spark, base_dir, run, month)
    keys = [*stress_jobs.MART_KEYS, "rev_segment"]
    rows = lambda name: t.filter(F.col("rev_segment") == name)
    banks, scale = stress_jobs.rated(spark, base_dir, rows("BANK"))
    derivatives = st.stress_derivatives(rows("DERIVATIVE").withColumn("segment", F.lit("DERIVATIVE")), p, keys)
    past_due = st.with_scenarios(rows("PAST_DUE")).withColumns({
        "crm": F.col("appl_crm_amt_hke"), "ead": F.col("appl_crm_amt_hke") * st.ccf_factor(), "rwa": F.col("risk_weighted_amt_hke")})
    parts = [
        stress_reverse_mortgages(rows("RML"), p, stress_jobs._collateral(spark, base_dir, month), keys),
        stress_reverse_loans(t, p, keys), st.stress_banks(banks, p, scale, keys), derivatives.withColumn("ead", F.col("crm")), past_due,
    ]
    empty = F.lit(None).cast("double")
    parts = [x.select(*keys, "scenario", *[F.col(c) if c in x.columns else empty.alias(c) for c in MEASURES]) for x in parts]
    return reduce(DataFrame.unionByName, parts).withColumn("run", F.lit(run))


def _report(mart: DataFrame) -> DataFrame:
    m = mart.withColumn("scope", F.explode(scopes()))
    sums = [F.sum(c).alias(c) for c in ["crm_actual", "rwa_actual", *MEASURES]]
    return m.groupBy("run", "scope", "cls", "rev_segment", "scenario").agg(F.count(F.lit(1)).alias("rows"), *sums)


def run_reverse_stress(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Reverse stress report by asset class x segment x scenario (consolidated and solo)."""
    return _report(reverse_mart(spark, base_dir, month, "RST")).drop("ead_npl_secured", "ead_npl_clean")


def run_recovery_plan(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Recovery-plan stress on the tagged book, with secured and clean NPL EAD totals."""
    return _report(reverse_mart(spark, base_dir, month, "RP"))


def securities_extract(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Consolidated AFS and repo rows with mild-scenario CRM, RW and RWA, written as CSV and returned."""
    mart = stress_jobs.stress_mart(spark, base_dir, month, keep=("acct_id", "port_cd", "acct_prod", "appl_risk_weight", "is_afs"))
    repo = F.coalesce(clean_code("port_cd").isin("B16", "B17"), F.lit(False))
    out = mart.filter((F.col("scenario") == 1) & F.col("in_consolidated") & (F.col("is_afs") | repo)).select(
        "extract_row_id", clean_code("acct_id").alias("acct_id"), clean_code("port_cd").alias("port_cd"),
        clean_code("acct_prod").alias("acct_prod"), "appl_risk_weight", F.col("crm").alias("crm_mild"), F.col("rwa").alias("rwa_mild"),
        F.try_divide(F.col("rwa") * 100.0, F.col("crm")).alias("rw_mild"))
    return landing.write_csv(spark, base_dir, "securities_extract", out, month)
