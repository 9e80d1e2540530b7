"""Financial-institution exposures: identification, notch and downgrade cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import blank_null, clean_code, upper_code

# Notch given to an unrated institution by its reported risk weight.
UNRATED_NOTCH_OF_RW = {20.0: 4, 50.0: 10, 100.0: 13, 150.0: 17}
# Off-balance portfolios whose exposure is converted by the CCF.
CCF_PORTS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B9a", "B9b", "B9c"]
WORST_NOTCH = 21


def institution_kind():
    orig = clean_code("orig_port_cd")
    sub = clean_code("cust_sub_typ_cd")
    sic = clean_code("cust_sic_cd")
    t = lambda c: F.coalesce(c, F.lit(False))
    return (
        F.when(t(orig.isin("IV", "IV_Y")), 1).when(t(orig == "V"), 2).when(t(sub.isin("34", "35", "36")), 3)
        .when(t(sic.startswith("9")), 4).when(t(sic.startswith("803") | sic.startswith("804")), 5)
    )


def institution_base(rated: DataFrame, scale: DataFrame) -> DataFrame:
    """Main-bank exposures to banks and securities firms with notch, proxies and flags.

    ``rated`` carries ``notch`` and ``ccy_group`` (``ratings.attach_notch``)
    and ``elim_lvl`` from the capital detail.
    """
    kwrows = rated.filter(upper_code("entity") == "KW").withColumn("kind", institution_kind()).filter(
        F.col("kind").isNotNull())
    rw = F.col("appl_risk_weight")
    proxy = F.lit(None).cast("int")
    for w, n in reversed(list(UNRATED_NOTCH_OF_RW.items())):
        proxy = F.when(rw == w, F.lit(n)).otherwise(proxy)
    cust = F.col("cust_sec_id")
    deleted = F.coalesce(cust.startswith("HKI") | cust.startswith("***") | cust.startswith("   "), F.lit(False))
    out = kwrows.withColumns({
        "unrated": F.col("notch").isNull(),
        "notch": F.coalesce(F.col("notch"), proxy).cast("int"),
        "deleted": deleted,
        "eliminated": F.col("elim_lvl").isNotNull(),
    })
    sp = F.broadcast(scale.select(F.col("notch").alias("_sn"), F.col("s_p").alias("grade")))
    return out.join(sp, out["notch"] == sp["_sn"], "left").drop("_sn")


def institution_downgrade(base: DataFrame, scale: DataFrame) -> DataFrame:
    """Today, three-notch downgrade and floor-at-11 cases with PD, RW, EL and RWA.

    Cases are emitted with ``inline`` (three rows per exposure); the scale is
    broadcast and looked up by the case notch.
    """
    b = base.filter(~F.col("deleted") & ~F.col("eliminated"))
    n = F.col("notch")
    cases = F.array(
        F.struct(F.lit(0).alias("case_no"), n.alias("case_notch")),
        F.struct(F.lit(1).alias("case_no"), (F.coalesce(n, F.lit(0)) + 3).alias("case_notch")),
        F.struct(F.lit(2).alias("case_no"), F.greatest(F.coalesce(n, F.lit(11)), F.lit(11)).alias("case_notch")),
    )
    x = b.select("*", F.inline(cases)).withColumn(
        "case_notch", F.when(F.col("case_notch") > WORST_NOTCH, WORST_NOTCH).otherwise(F.col("case_notch")))
    s = F.broadcast(scale.select(F.col("notch").alias("_sn"), F.col("pd_avg").alias("_pd"), F.col("rw_long").alias("_rwl")))
    x = x.join(s, x["case_notch"] == s["_sn"], "left")
    f = F.when(clean_code("port_cd").isin(CCF_PORTS), F.col("ccf") / 100.0).otherwise(F.lit(1.0))
    rw = F.when(F.col("case_no") == 0, F.col("appl_risk_weight")).otherwise(F.col("_rwl"))
    crm = F.col("appl_crm_amt_hke")
    return x.select(
        "extract_row_id", "case_no", F.col("case_notch").alias("notch"), F.col("_pd").alias("pd"), rw.alias("rw"),
        (crm * f * F.col("_pd") * 0.45).alias("el"),
        F.when(F.col("case_no") == 0, F.col("risk_weighted_amt_hke")).otherwise(crm * f * rw / 100.0).alias("rwa"),
        (crm * f).alias("exposure"), *[c for c in ("group_name", "cust_name", "cust_sec_id", "unrated") if c in base.columns],
    )


def institution_report(cases: DataFrame, by: str = "group") -> DataFrame:
    """Exposure, RWA and EL per case by group name (else customer) or by rated status, with totals."""
    label = (F.coalesce(blank_null("group_name"), blank_null("cust_name")) if by == "group"
             else F.when(F.col("unrated"), "UNRATED").otherwise("RATED"))
    r = cases.withColumn("_label", label).rollup("case_no", "_label").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("exposure"), F.coalesce(F.sum("rwa"), F.lit(0.0)).alias("rwa"), F.coalesce(F.sum("el"), F.lit(0.0)).alias("el"),
    ).filter(F.col("case_no").isNotNull())
    return r.select("case_no", F.when(F.col("_gid") == 1, "TOTAL").otherwise(F.col("_label")).alias(by),
                    "rows", "exposure", "rwa", "el")
