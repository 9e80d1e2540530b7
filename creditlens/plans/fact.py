"""Building the month's exposure fact and its correction steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_code, month_end, spread_key
from creditlens.operators import capital as cap
from creditlens.operators import corrections as cor
from creditlens.operators import ratings as rt
from creditlens.plans.book import capital_book, manual_corrections
from creditlens.sources import landing
from creditlens.sources.tables import DEFAULT_MONTH, month_allocations, month_exposures, read_table


def apply_corrections(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, rules: DataFrame | None = None) -> DataFrame:
    """The month's extract with the manual corrections that apply before the standing rules: new values, added rows, audit codes.

    ``rules`` is a rule table; without one, the stored corrections are used.
    """
    rules = cor.rules_in_force(manual_corrections(spark, base_dir) if rules is None else rules, month_end(month))
    return cor.apply_corrections(cor.start_corrections(month_exposures(spark, base_dir, month)), rules, cor.EXTRACT)


# Guarantor risk weight for the guaranteed slice.
GUARANTEE_RW = 20.0


def split_guaranteed_rows(exposures: DataFrame) -> DataFrame:
    """Replace slices under a guarantor (``guarantor_id``) by a guaranteed and an uncovered part.

    The part that collateral covers weighs as the guarantor does, the rest as before mitigation. With the original weight
    w0, the applied weight w and the guarantor's weight g, the covered share is (w0 - w) / (w0 - g), between 0 and 1. The
    parts add up to the row they replace, which keeps its place with ``flag_delete`` set.
    """
    w0, w, amount = F.col("orig_risk_weight"), F.col("appl_risk_weight"), F.col("appl_crm_amt_hke")
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide(w0 - w, w0 - GUARANTEE_RW)))
    flagged = F.coalesce(F.col("guarantor_id").isNotNull() & (w0 > GUARANTEE_RW) & (w < w0) & (amount > 0), F.lit(False))
    e = exposures.withColumns({"_flag": flagged, "_share": share})
    kept = e.withColumns({"flag_delete": F.when(F.col("_flag"), "SPLIT"), "slice_no": F.lit(0)})
    part = lambda no, size, weight: F.struct(F.lit(no).alias("slice_no"), (amount * size).alias("_amt"), weight.alias("_rw"))
    slices = e.filter("_flag").select("*", F.inline(F.array(
        part(1, F.col("_share"), F.lit(GUARANTEE_RW)), part(2, 1 - F.col("_share"), w0)))).withColumns({
            "appl_crm_amt_hke": F.col("_amt"), "appl_risk_weight": F.col("_rw"),
            "risk_weighted_amt_hke": F.col("_amt") * F.col("_rw") / 100.0, "flag_delete": F.lit(None).cast("string"),
        }).drop("_amt", "_rw")
    return kept.unionByName(slices).drop("_flag", "_share")


def split_guaranteed(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The month's extract with partially guaranteed slices split and re-weighted."""
    rows = cap.attach_guarantors(month_exposures(spark, base_dir, month), read_table(spark, base_dir, "guarantors"))
    return split_guaranteed_rows(rows).select(
        "extract_row_id", "slice_no", "flag_delete", clean_code("port_cd").alias("port_cd"), "appl_crm_amt_hke",
        "appl_risk_weight", "risk_weighted_amt_hke")


def assign_rating_to(e: DataFrame, issuers: DataFrame, bonds: DataFrame, guarantors: DataFrame,
                     scale: DataFrame) -> DataFrame:
    """Rating notch: bond, else customer, else guarantor; proxies for unrated banks and securities firms."""
    rated = rt.attach_notch(e, issuers, bonds).withColumnRenamed("notch", "_own")
    g = cap.attach_guarantors(rated, guarantors)
    gi = issuers.select(F.col("rm_cust_id").alias("_gc"), F.col("ccy_group").alias("_gg"), F.col("notch").alias("_gn"))
    g = g.join(gi, (spread_key(F.trim("guarantor_id"), g) == gi["_gc"]) & (g["ccy_group"] == gi["_gg"]), "left")
    port = clean_code("port_cd")
    ivv = F.coalesce(port.isin("IV", "V"), F.lit(False))
    short = F.coalesce(clean_code("short_term_claim_ind") == "Y", F.lit(False))
    rw = F.col("appl_risk_weight")
    notch = F.coalesce("_own", "_gn")
    capped = F.when(ivv & ~short & (rw == 20) & notch.isNotNull(), F.least(notch, F.lit(4))).otherwise(notch)
    proxy = F.when(short & (rw == 20), 8).when(short & (rw == 50), 12).when(~short & (rw == 20), 4).when(
        ~short & (rw == 50), 8).when(~short & (rw == 100), 12)
    final = F.when(ivv & notch.isNull(), proxy).otherwise(capped)
    out = g.withColumns({
        "notch_source": F.when(F.col("_bond_notch").isNotNull(), "BOND").when(F.col("_iss_notch").isNotNull(), "CUSTOMER")
        .when(F.col("_gn").isNotNull(), "GUARANTOR").when(ivv & proxy.isNotNull(), "PROXY"),
        "notch": final.cast("int"),
    })
    sp = F.broadcast(scale.select(F.col("notch").alias("_sn"), F.col("s_p").alias("ecai_rating")))
    return out.join(sp, out["notch"] == sp["_sn"], "left").drop("_sn", "_gc", "_gg", "_gn", "_own", "_bond_notch",
                                                              "_iss_notch")


def assign_rating(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Rating notch, its source and the mapped grade of each exposure row."""
    ratings = read_table(spark, base_dir, "agency_ratings")
    scale = F.broadcast(read_table(spark, base_dir, "rating_scale"))
    out = assign_rating_to(month_exposures(spark, base_dir, month), rt.issuer_ratings(ratings, scale),
                           rt.bond_ratings(ratings, scale), read_table(spark, base_dir, "guarantors"), scale)
    return out.select("extract_row_id", "ccy_group", "notch", "notch_source", "ecai_rating")


def exposure_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, corrections: DataFrame | None = None) -> DataFrame:
    """The month's exposure fact as a plan: the capital book with ratings, guarantors, collateral and amount splits.

    ``corrections`` is a rule table of manual corrections, as for the book.
    """
    ratings, scale = read_table(spark, base_dir, "agency_ratings"), F.broadcast(read_table(spark, base_dir, "rating_scale"))
    e = assign_rating_to(capital_book(spark, base_dir, month, corrections), rt.issuer_ratings(ratings, scale), rt.bond_ratings(ratings, scale),
                         read_table(spark, base_dir, "guarantors"), scale)
    coll = cap.account_collateral(month_allocations(spark, base_dir, month)).select(
        F.col("acct_key").alias("_ck"), F.col("cmv").alias("coll_cmv"))
    e = e.join(coll, spread_key("acct_key", e) == coll["_ck"], "left").drop("_ck")
    return cap.flag_debt_securities(cap.allocate_pre_crm(e))


def build_exposure_fact(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, corrections: DataFrame | None = None) -> DataFrame:
    """Build and store the month's exposure fact (partition report_month=M, replaced); return it."""
    rows = exposure_fact(spark, base_dir, month, corrections)
    return landing.write_month(spark, base_dir, "exposure_fact", rows, month, replace=True)
