"""Rating selection: agency grades to notches, one notch per issuer or bond.

Among the distinct notches of a subject the only one is taken, else the
second best (second smallest).  The rating scale is a fixed 21-row table and
is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import blank_null, clean_code, spread_key

AGENCY_COLUMN = {"MOODY_S": "moody_s", "S_P": "s_p", "FITCH": "fitch"}


def grade_notches(scale: DataFrame) -> DataFrame:
    """(agency, grade, notch) for every agency column of the scale."""
    stack = F.array(*[
        F.struct(F.lit(agency).alias("agency"), F.trim(F.col(col)).alias("grade"), F.col("notch").alias("notch"))
        for agency, col in AGENCY_COLUMN.items()
    ])
    return F.broadcast(scale.select(F.inline(stack)))


def _select(graded: DataFrame, keys: list[str]) -> DataFrame:
    g = graded.groupBy(*keys).agg(F.array_sort(F.collect_set("notch")).alias("_n"))
    return g.select(
        *keys,
        F.when(F.size("_n") == 1, F.col("_n")[0]).otherwise(F.col("_n")[1]).alias("notch"),
        F.size("_n").alias("notch_count"),
    )


def issuer_ratings(ratings: DataFrame, scale: DataFrame) -> DataFrame:
    """Notch per (customer, currency group) from up to three agencies, with the S&P grade."""
    r = ratings.filter((F.col("subject_kind") == "ISSUER") & F.col("rm_cust_id").isNotNull()).select(
        F.trim("rm_cust_id").alias("rm_cust_id"), "ccy_group", "agency", F.trim("grade").alias("grade"))
    graded = r.join(grade_notches(scale), ["agency", "grade"])
    sel = _select(graded, ["rm_cust_id", "ccy_group"])
    sp = F.broadcast(scale.select(F.col("notch").alias("_sn"), F.col("s_p").alias("grade_s_p")))
    return sel.join(sp, sel["notch"] == sp["_sn"], "left").drop("_sn")


def bond_key(secid, cc, pt, inv):
    return F.concat_ws("-", F.trim(secid), F.trim(cc), F.trim(pt), F.trim(inv))


def bond_ratings(ratings: DataFrame, scale: DataFrame) -> DataFrame:
    """Notch per bond from its Moody's and S&P grades (provisional 'e' removed)."""
    r = ratings.filter(
        (F.col("subject_kind") == "BOND") & F.col("grade").isNotNull() & F.col("agency").isin("MOODY_S", "S_P")
    ).select(
        bond_key(F.col("bond_secid"), F.col("bond_cc"), F.col("bond_pt"), F.col("bond_inv")).alias("bond_key"),
        "agency", F.trim(F.regexp_replace("grade", "e", "")).alias("grade"),
    )
    graded = r.join(grade_notches(scale), ["agency", "grade"])
    return _select(graded, ["bond_key"])


def currency_group(curr="curr_cd", country="country_cd"):
    """LOC when the currency's first two letters equal the country, else FGN."""
    same = F.substring(clean_code(curr), 1, 2) == clean_code(country)
    return F.when(F.coalesce(same, F.lit(False)), F.lit("LOC")).otherwise(F.lit("FGN"))


def attach_notch(exposures: DataFrame, issuers: DataFrame, bonds: DataFrame) -> DataFrame:
    """Bond notch by ``exp_ref``, else the customer's issuer notch for its currency group.

    Most exposures have no reference, and those from sheets have no customer.
    """
    e = exposures.withColumns({"ccy_group": currency_group(), "_ref": spread_key(blank_null("exp_ref"), exposures)})
    b = bonds.select(F.col("bond_key").alias("_bk"), F.col("notch").alias("_bond_notch"))
    i = issuers.select(F.col("rm_cust_id").alias("_ic"), F.col("ccy_group").alias("_ig"),
                       F.col("notch").alias("_iss_notch"))
    e = e.join(b, e["_ref"] == b["_bk"], "left").drop("_ref")
    e = e.join(i, (spread_key(clean_code("cust_sec_id"), e) == i["_ic"]) & (e["ccy_group"] == i["_ig"]), "left")
    return e.withColumn("notch", F.coalesce("_bond_notch", "_iss_notch")).drop("_bk", "_ic", "_ig")
