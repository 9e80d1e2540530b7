"""Stress-test projections (base, mild, medium, severe).

Exposures are routed to one segment each, exploded to four scenario rows
and joined to the scenario's parameters (a four-row table, or one row per
segment and scenario, both broadcast).  Every projection is then plain
column arithmetic inside one whole-stage-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import blank_null, clean_code, keyed_uniform, null_sum, plain_number, upper_code
from creditlens.operators.capital import effective_class
from creditlens.operators.tables import number_within
from creditlens.sources.parameters import parameter_row, segment_parameters, with_parameters
from creditlens.sources.tables import by_month

SEGMENT_OF_CLASS = [
    ("SOVEREIGN", ["01", "02", "03"]),
    ("CASH", ["08"]),
    ("PAST_DUE", ["12", "13"]),
    ("BANK", ["04", "05"]),
    ("MORTGAGE", ["10"]),
    ("DERIVATIVE", ["14"]),
    ("OTHER_LOAN", ["06", "07", "09", "11"]),
]

# Parameter segment of each business unit for other loans.
LOAN_SEGMENT_OF_BU = {
    "CBG": "WBG", "CBIC": "CBIC", "IBG": "IBG", "MBR": "IBG", "RBG-BB": "BB",
    "CTU": "CTU", "FUND": "CTU", "TSY": "CTU", "RBG": "ORR", "CARD": "ORR", "SCBF": "ORR",
}

SCENARIOS = [0, 1, 2, 3]

#: Columns that identify a row of the extract in the results.
ROW = ("extract_row_id",)


def on_balance() -> Column:
    return ~F.coalesce(clean_code("port_cd").startswith("B"), F.lit(False))


def stress_segments(classified: DataFrame) -> DataFrame:
    """``cls`` (class used for routing) and exactly one ``segment`` per exposure."""
    return classified.withColumn("cls", effective_class()).withColumn("segment", segment_of(F.col("cls")))


def segment_of(cls: Column) -> Column:
    found = [F.when(cls.isin(classes), F.lit(name)) for name, classes in SEGMENT_OF_CLASS]
    return F.coalesce(*found, F.lit("EXCEPTION"))


def with_scenarios(df: DataFrame, scenarios=SCENARIOS) -> DataFrame:
    return df.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in scenarios])))


def ccf_factor(null_ccf_as_one: bool = False) -> Column:
    """CCF/100 for off-balance ('B') ports, else 1."""
    ccf = F.col("ccf") / 100.0
    if null_ccf_as_one:
        ccf = F.coalesce(ccf, F.lit(1.0))
    return F.when(F.coalesce(clean_code("port_cd").startswith("B"), F.lit(False)), ccf).otherwise(F.lit(1.0))


def stress_passthrough(seg: DataFrame, keep=ROW) -> DataFrame:
    """Sovereign and past-due rows repeat today's values in every scenario."""
    rows = with_scenarios(seg.filter(F.col("segment").isin("SOVEREIGN", "PAST_DUE")))
    crm = F.col("appl_crm_amt_hke")
    return rows.select(*keep, "scenario", "segment", crm.alias("crm"), (crm * ccf_factor()).alias("ead"),
                       F.col("risk_weighted_amt_hke").alias("rwa"))


def growth_row(effective: DataFrame) -> DataFrame:
    return parameter_row(effective, {"g": ("ALL", "LOAN_GROWTH")})


def stress_cash(seg: DataFrame, effective: DataFrame, keep=ROW) -> DataFrame:
    """Cash rows grow by the scenario's loan growth (on-balance, not consolidation entries)."""
    rows = with_parameters(with_scenarios(seg.filter(F.col("segment") == "CASH")), growth_row(effective))
    grows = on_balance() & F.coalesce(clean_code("icaap_bus_unit") != "CONSOL ADJ", F.lit(True))
    f = F.when(grows, 1 + F.col("g")).otherwise(F.lit(1.0))
    crm = F.col("appl_crm_amt_hke")
    ead0 = F.when(F.coalesce(clean_code("port_cd").startswith("B"), F.lit(False)), crm * F.col("ccf") / 100.0).otherwise(crm)
    return rows.select(*keep, "scenario", (crm * f).alias("crm"), (ead0 * f).alias("ead"),
                       (F.col("risk_weighted_amt_hke") * f).alias("rwa"))


def stress_derivatives(seg: DataFrame, effective: DataFrame, keep=ROW) -> DataFrame:
    """Current exposure scaled by the multiplier, a non-performing share split out.

    Rows typed from sheets (``source`` other than the extract) have no current exposure and keep today's amounts.
    """
    p = parameter_row(effective, {"k": ("DERIV", "CURR_EXP_MULTIPLIER"), "n": ("DERIV", "NPL")})
    rows = with_parameters(with_scenarios(seg.filter(F.col("segment") == "DERIVATIVE")), p)
    appl, orig = F.col("appl_crm_amt_hke"), F.col("orig_crm_amt_hke")
    mitigated = blank_null("coll_acct_id").isNotNull() & F.coalesce(appl != orig, F.lit(False))
    unchanged = (F.col("scenario") == 0) | F.coalesce(clean_code("port_cd") == "B18", F.lit(False)) | mitigated
    if "source" in seg.columns:
        unchanged |= F.col("source") != "EXTRACT"
    n = F.coalesce(F.col("n"), F.lit(0.0))
    t = null_sum(F.col("cur_exp_amt_hke") * F.col("k"), F.col("potent_exp_amt_hke")) - (orig - appl)
    crm = t * (1 - n)
    crm_npl = t * n
    return rows.select(
        *keep, "scenario",
        F.when(unchanged, appl).otherwise(crm).alias("crm"),
        F.when(unchanged, F.col("risk_weighted_amt_hke")).otherwise(crm * F.col("appl_risk_weight") / 100.0).alias("rwa"),
        F.when(~unchanged, crm_npl).alias("crm_npl"),
        F.when(~unchanged, 1.5 * crm_npl).alias("rwa_npl"),
    )


def impairment(grown: Column, n: Column, c: Column, lgd: Column) -> dict[str, Column]:
    """The impairment kernel for a stressed scenario.

    ``grown`` exposure splits into performing ``crm`` and non-performing
    ``crm_npl``; the non-performing part is secured by coverage ``c``; the
    clean part loses ``lgd`` as allowance ``ia``; the unprovisioned clean part
    carries a 150% weight.
    """
    crm_npl = grown * n
    secured = crm_npl * c
    clean = crm_npl - secured
    ia = clean * lgd
    return {
        "crm": grown * (1 - n), "crm_npl": crm_npl, "ia": ia, "ead_npl": crm_npl - ia,
        "rwa_npl": secured + 1.5 * (clean - ia), "secured": secured, "clean": clean,
    }


def stress_other_loans(seg: DataFrame, effective: DataFrame, segment_of_bu=LOAN_SEGMENT_OF_BU) -> DataFrame:
    """Kernel per business-unit parameter segment for on-balance other loans."""
    bu_map = F.create_map(*[F.lit(x) for kv in segment_of_bu.items() for x in kv])
    rows = seg.filter((F.col("segment") == "OTHER_LOAN") & on_balance()).withColumn(
        "seg", F.try_element_at(bu_map, upper_code("icaap_bus_unit"))).filter(F.col("seg").isNotNull())
    rows = with_scenarios(rows)
    g = parameter_row(effective, {"g": ("ALL", "LOAN_GROWTH"), "yoy": ("HK", "PROPERTY_PRICE_YOY"),
                                  "haircut": ("HK", "PROPERTY_COLL_HAIRCUT")})
    sp = segment_parameters(effective, {"npl": "NPL", "nplbase": "NPLBASE", "nplcov": "NPLCOV", "lgd": "LGD"},
                            base_only={"nplbase"}).withColumnRenamed("segment", "seg")
    rows = with_parameters(with_parameters(rows, g), sp, "seg")
    grown = F.col("appl_crm_amt_hke") * (1 + F.col("g"))
    n = F.col("nplbase") + F.col("npl")
    c = F.col("nplcov") * (1 + F.col("yoy")) * (1 - F.col("haircut"))
    k = impairment(grown, n, c, F.col("lgd"))
    s0 = F.col("scenario") == 0
    return rows.select(
        "extract_row_id", "scenario", "seg",
        F.when(s0, grown).otherwise(k["crm"]).alias("crm"),
        F.when(~s0, k["crm_npl"]).alias("crm_npl"),
        F.when(~s0, k["ia"]).alias("ia"),
        F.when(~s0, k["ead_npl"]).alias("ead_npl"),
        F.when(s0, F.col("risk_weighted_amt_hke") * (1 + F.col("g")))
        .otherwise(k["crm"] * F.col("appl_risk_weight") / 100.0).alias("rwa"),
        F.when(~s0, k["rwa_npl"]).alias("rwa_npl"),
    )


def mortgage_ltv(exposures: DataFrame, collateral: DataFrame) -> DataFrame:
    """Collateral value and current LTV per mortgage row; CMV imputed from the original LTV when missing."""
    c = collateral.select("acct_key", *by_month(collateral), F.col("cmv").alias("_cmv"))
    j = exposures.join(c, ["acct_key", *by_month(collateral)], "left")
    crm = F.col("appl_crm_amt_hke")
    given = F.coalesce(F.col("_cmv") != 0, F.lit(False))
    imputed = F.when(F.coalesce(F.col("orig_ltv_ratio") != 0, F.lit(False)), crm / (F.col("orig_ltv_ratio") / 100.0))
    cmv = F.when(given, F.col("_cmv")).otherwise(imputed)
    j = j.withColumns({"crm": crm, "cmv": cmv, "cmv_imputed": ~given})
    ltv = F.when(F.coalesce(F.col("cmv") != 0, F.lit(False)), F.col("crm") / F.col("cmv") * 100.0).otherwise(
        F.col("cur_ltv_ratio"))
    return j.withColumn("ltv", ltv).drop("_cmv")


def stress_mortgages(mortgages: DataFrame, effective: DataFrame, keep=ROW) -> DataFrame:
    """Collateral shocked by property prices and haircuts; LTV-driven coverage in the kernel.

    ``mortgages`` carries ``cmv`` and ``ltv`` (``mortgage_ltv``) and the
    capital-detail business unit.
    """
    p = parameter_row(effective, {
        "g": ("ALL", "LOAN_GROWTH"), "npl": ("RML", "NPL"), "nplbase": ("RML", "NPLBASE"), "lgd": ("RML", "LGD"),
        "hk_yoy": ("HK", "PROPERTY_PRICE_YOY"), "hk_cut": ("HK", "PROPERTY_COLL_HAIRCUT"),
        "cn_yoy": ("CN", "PROPERTY_PRICE_YOY"), "cn_cut": ("CN", "PROPERTY_COLL_HAIRCUT"),
    }, base_only={"nplbase"})
    u = clean_code("icaap_bus_unit")
    rows = with_scenarios(mortgages.withColumn("_cn", F.coalesce(u.isin("CBIC", "WBG-REF"), F.lit(False)))
                          .withColumn("_consol", F.coalesce(u == "CONSOL ADJ", F.lit(False)))
                          .withColumnRenamed("ltv", "ltv0"))
    rows = with_parameters(rows, p)
    d = F.when(F.col("_cn"), (1 + F.col("cn_yoy")) * (1 - F.col("cn_cut"))).otherwise(
        (1 + F.col("hk_yoy")) * (1 - F.col("hk_cut")))
    grown = F.col("appl_crm_amt_hke") * (1 + F.col("g"))
    rows = rows.withColumns({"_d": d, "_grown": grown})
    ltv = F.try_divide("ltv0", "_d")
    ltv = F.when(F.coalesce(ltv != 0, F.lit(False)), ltv).otherwise(
        F.try_divide(F.col("_grown"), F.col("cmv") * (1 + F.col("g")) * F.col("_d")) * 100.0)
    rows = rows.withColumn("ltv", ltv)
    coverage = F.when(F.coalesce(F.col("ltv") != 0, F.lit(False)),
                      F.least(F.lit(1.0), F.greatest(F.lit(0.0), 100.0 / F.col("ltv")))).otherwise(F.lit(0.0))
    rows = rows.withColumn("coverage", coverage)
    k = impairment(F.col("_grown"), F.col("nplbase") + F.col("npl"), F.col("coverage"), F.col("lgd"))
    flat = (F.col("scenario") == 0) | F.col("_consol")
    rwa_flat = F.when(F.col("_consol"), F.col("risk_weighted_amt_hke")).otherwise(
        F.col("risk_weighted_amt_hke") * (1 + F.col("g")))
    return rows.select(
        *keep, "scenario", "ltv", "coverage",
        F.when(flat, F.col("_grown")).otherwise(k["crm"]).alias("crm"),
        F.when(~flat, k["crm_npl"]).alias("crm_npl"),
        F.when(~flat, k["ia"]).alias("ia"),
        F.when(~flat, k["ead_npl"]).alias("ead_npl"),
        F.when(flat, rwa_flat).otherwise(k["crm"] * F.col("appl_risk_weight") / 100.0).alias("rwa"),
        F.when(~flat, k["rwa_npl"]).alias("rwa_npl"),
    )


PUL_RATE_OF_BUCKET = {"M0": "NPL_00DPD", "M1": "NPL_30DPD", "M2": "NPL_60DPD", "M3": "NPL_90DPD"}


def stress_unsecured(loans: DataFrame, effective: DataFrame) -> DataFrame:
    """Personal unsecured loans: NPL rate by delinquency bucket (severe column), full loss."""
    wanted = {"g": ("ALL", "LOAN_GROWTH")}
    wanted.update({f"n_{b}": ("PUL", t) for b, t in PUL_RATE_OF_BUCKET.items()})
    p = parameter_row(effective, wanted, severe_only={f"n_{b}" for b in PUL_RATE_OF_BUCKET})
    rows = with_parameters(with_scenarios(loans.filter((clean_code("prod_typ") == "PIL") & (clean_code("book") == "PBG"))), p)
    bucket = clean_code("delq_bucket")
    n = F.lit(1.0)
    for b in reversed(list(PUL_RATE_OF_BUCKET)):
        n = F.when(bucket == b, F.col(f"n_{b}")).otherwise(n)
    crm0 = F.col("prin_hke")
    grown = crm0 * (1 + F.col("g"))
    crm, crm_npl = grown * (1 - n), grown * n
    s0 = F.col("scenario") == 0
    return rows.select(
        "loan_row_id", "scenario",
        F.when(s0, crm0).otherwise(crm).alias("crm"),
        F.when(~s0, crm_npl).alias("crm_npl"),
        F.when(~s0, crm_npl).alias("ca"),
        F.when(s0, crm0).otherwise(crm + crm_npl - crm_npl).alias("ead"),
        F.when(~s0, crm_npl).alias("ead_npl"),
    )


# Delinquency migration: per DSR band and starting bucket, the cumulative upper
# bound (percent of the cell, inclusive) of staying and of each target bucket.
MIGRATION_MATRIX = [
    (1, "M0", [("M0", 97.1), ("M1", 99.6), ("M3", 99.8), ("M4", 100.0)]),
    (1, "M1", [("M1", 90.9), ("M2", 100.0)]),
    (2, "M0", [("M0", 95.6), ("M1", 99.3), ("M2", 99.5), ("M3", 99.9), ("M5", 100.0)]),
    (2, "M1", [("M1", 96.8), ("M2", 100.0)]),
    (2, "M2", [("M2", 80.0), ("M3", 100.0)]),
    (3, "M0", [("M0", 98.0), ("M1", 99.5), ("M2", 99.8), ("M3", 99.9), ("M4", 100.0)]),
    (3, "M1", [("M1", 92.7), ("M2", 97.6), ("M3", 100.0)]),
    (4, "M0", [("M0", 99.2), ("M1", 99.8), ("M6", 100.0)]),
]
DSR_MULTIPLIER = 1.3703


def migration_table(spark) -> DataFrame:
    """The matrix as rows (band, from, to, lower, upper) in tenths of a percent."""
    rows = []
    for band, frm, targets in MIGRATION_MATRIX:
        lo = 0
        for to, bound in targets:
            hi = int(round(bound * 10))
            rows.append((band, frm, to, lo, hi))
            lo = hi
    return spark.createDataFrame(rows, "band int, from_bucket string, to_bucket string, lo int, hi int")


def dsr_band(dsr_text: str = "dsr_text") -> Column:
    dsr = F.coalesce(plain_number(dsr_text) * DSR_MULTIPLIER, F.lit(70.0))
    return F.when(dsr <= 30, 1).when(dsr <= 50, 2).when(dsr <= 70, 3).otherwise(4)


def migrate_delinquency(loans: DataFrame, seed: str = "pul-migration") -> DataFrame:
    """Move unsecured loans between buckets by exact quotas per (DSR band, bucket) cell.

    Rows of a cell are ranked in a keyed random order (``number_within``
    spreads a large cell over many tasks); rank k of N goes to the first
    target whose bound satisfies 1000k <= bound_tenths * N, so the moved
    counts are exact.  Cells outside the matrix stay.
    """
    rows = loans.filter((clean_code("prod_typ") == "PIL") & blank_null("delq_bucket").isNotNull()).select(
        "loan_row_id", dsr_band().alias("band"), clean_code("delq_bucket").alias("from_bucket"),
        keyed_uniform(F.lit(seed), F.col("loan_row_id")).alias("_u"))
    ranked = number_within(rows, F.struct("band", "from_bucket"), "_u", "_k", "_n", bucket_width=1.0 / 4096,
                           number_type="long")
    m = F.broadcast(migration_table(loans.sparkSession))
    cond = ((ranked["band"] == m["band"]) & (ranked["from_bucket"] == m["from_bucket"])
            & (F.lit(1000) * ranked["_k"] > m["lo"] * ranked["_n"]) & (F.lit(1000) * ranked["_k"] <= m["hi"] * ranked["_n"]))
    moved = ranked.join(m, cond, "left").select(
        "loan_row_id", ranked["band"], ranked["from_bucket"], F.coalesce(m["to_bucket"], ranked["from_bucket"]).alias("to_bucket"))
    return moved


def migration_counts(moved: DataFrame) -> DataFrame:
    return moved.groupBy("band", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("accounts"))


TAXI_DSR_OF_SCENARIO = {1: "dsr_up1", 2: "dsr_up2dn2", 3: "dsr_up3dn2"}
TAXI_IA_OF_SCENARIO = {1: "uns_20", 2: "uns_20", 3: "uns_50"}


def stress_taxi(loans: DataFrame, shocks: DataFrame, seed: str = "taxi-default", chance: float = 0.25) -> DataFrame:
    """Per (loan, scenario 1-3): eligibility by borrower type and stressed DSR, keyed random default.

    Defaulted loans book the licence's unsecured loss as allowance, lose it
    from exposure and carry a 150% weight.
    """
    t = loans.filter(clean_code("prod_typ") == "TAXI").withColumn("_lic", clean_code("taxi_licence_no"))
    s = shocks.withColumnRenamed("licence_no", "_lic")
    rows = with_scenarios(t.join(s, "_lic", "left"), [1, 2, 3])
    dsr = F.when(F.col("scenario") == 1, F.col(TAXI_DSR_OF_SCENARIO[1])).when(
        F.col("scenario") == 2, F.col(TAXI_DSR_OF_SCENARIO[2])).otherwise(F.col(TAXI_DSR_OF_SCENARIO[3]))
    ia = F.when(F.col("scenario") == 3, F.col("uns_50")).otherwise(F.col("uns_20"))
    bt = F.col("borrower_type")
    eligible = F.coalesce(((bt == "INVESTOR") & (dsr >= 1.0)) | ((bt == "OWNER") & (dsr >= 0.7)), F.lit(False))
    defaulted = eligible & (keyed_uniform(F.lit(seed), F.col("loan_row_id"), F.col("scenario")) < chance)
    crm = F.col("prin_hke")
    return rows.select(
        "loan_row_id", "scenario", eligible.alias("eligible"), defaulted.alias("defaulted"),
        F.when(defaulted, ia).alias("ia"),
        F.when(defaulted, crm - F.coalesce(ia, F.lit(0.0))).otherwise(crm).alias("crm"),
        F.when(defaulted, (crm - F.coalesce(ia, F.lit(0.0))) * 1.5).alias("rwa"),
    )


def taxi_summary(taxi: DataFrame) -> DataFrame:
    spark = taxi.sparkSession
    agg = taxi.groupBy("scenario").agg(
        F.sum(F.col("eligible").cast("long")).alias("eligible"),
        F.sum(F.col("defaulted").cast("long")).alias("defaulted"),
        F.coalesce(F.sum("ia"), F.lit(0.0)).alias("ia_total"))
    scen = spark.range(1, 4).select(F.col("id").cast("int").alias("scenario"))
    return scen.join(agg, "scenario", "left").select(
        "scenario", F.coalesce("eligible", F.lit(0)).cast("long").alias("eligible"),
        F.coalesce("defaulted", F.lit(0)).cast("long").alias("defaulted"),
        F.coalesce("ia_total", F.lit(0.0)).alias("ia_total"))


def stress_banks(rated_banks: DataFrame, effective: DataFrame, scale: DataFrame, keep=ROW) -> DataFrame:
    """Bank and securities-firm rows downgraded by the scenario notch shifts.

    notch0 = notch + base shift. On ports IV and V, consolidation entries
    left out, scenarios 1-3 add their shift (capped at the worst notch) and
    take the long- or short-term weight of the new notch, never below
    today's; all other rows keep notch0 and today's weight.
    EL = CRM x PD x LGD x f and RWA = CRM x RW/100 x f, with f = CCF/100 for
    off-balance ports and 1 otherwise.
    """
    p = parameter_row(effective, {"shift": ("FI", "NOTCH"), "shift0": ("FI", "NOTCH"), "lgd": ("FI", "LGD")},
                      base_only={"shift0"})
    rows = with_parameters(with_scenarios(rated_banks), p)
    notch0 = F.coalesce(F.col("notch").cast("double"), F.lit(0.0)) + F.coalesce(F.col("shift0"), F.lit(0.0))
    port = clean_code("port_cd")
    ivv = F.coalesce(port.isin("IV", "V"), F.lit(False)) & F.coalesce(upper_code("icaap_bus_unit") != "CONSOL ADJ", F.lit(True))
    notch_s = F.when(ivv & (F.col("scenario") > 0), notch0 + F.coalesce(F.col("shift"), F.lit(0.0))).otherwise(notch0)
    rows = rows.withColumn("notch_st", F.least(F.round(notch_s).cast("int"), F.lit(21)))
    sc = F.broadcast(scale.select(F.col("notch").alias("_sn"), F.col("pd_avg").alias("pd"),
                                  F.col("rw_long").alias("_rwl"), F.col("rw_short").alias("_rws")))
    rows = rows.join(sc, rows["notch_st"] == sc["_sn"], "left")
    short = F.coalesce(clean_code("short_term_claim_ind") == "Y", F.lit(False))
    today = F.col("appl_risk_weight")
    new_rw = F.greatest(F.when(short, F.col("_rws")).otherwise(F.col("_rwl")), F.coalesce(today, F.lit(0.0)))
    rw = F.when(ivv & (F.col("scenario") > 0), new_rw).otherwise(today)
    f = ccf_factor()
    crm = F.col("appl_crm_amt_hke")
    return rows.select(
        *keep, "scenario", "notch_st", "pd", rw.alias("rw"), crm.alias("crm"),
        (crm * f).alias("ead"), (crm * F.col("pd") * F.col("lgd") * f).alias("el"), (crm * rw / 100.0 * f).alias("rwa"),
    )


MART_MEASURES = ["crm", "ead", "rwa", "crm_npl", "ia", "ead_npl", "rwa_npl", "ca", "el"]


def to_mart(part: DataFrame, keep, ead: Column | None = None) -> DataFrame:
    """One segment's result with all measures of the mart; ``ead`` fills that column where the segment has none."""
    if "ead" not in part.columns and ead is not None:
        part = part.withColumn("ead", ead)
    cols = [F.col(c) if c in part.columns else F.lit(None).cast("double").alias(c) for c in MART_MEASURES]
    return part.select(*keep, "scenario", *cols)


#: Parameter segment of each unit group for loans, and the groups whose collateral lies on the mainland.
LOAN_SEGMENT_OF_GROUP = {
    "WBG": "WBG", "CBIC": "CBIC", "IBG": "IBG", "CTU": "CTU", "WBG-REF": "WBG_REF", "IBG-SGP": "IBG", "PBG-BB": "BB", "PBG": "ORR",
}
MAINLAND_GROUPS = ("CBIC", "WBG-REF")


def stress_loan_book(loans: DataFrame, effective: DataFrame, keep=ROW) -> DataFrame:
    """Other loans, on and off balance, under the parameters of their unit group (``bu_group``).

    The formulas are those of ``impairment``; off balance, all results but the two exposure amounts count at the credit
    conversion factor. A group without parameters keeps today's values in every scenario.
    """
    groups = F.create_map(*[F.lit(x) for pair in LOAN_SEGMENT_OF_GROUP.items() for x in pair])
    common = parameter_row(effective, {
        "g": ("ALL", "LOAN_GROWTH"), "hk_yoy": ("HK", "PROPERTY_PRICE_YOY"), "hk_cut": ("HK", "PROPERTY_COLL_HAIRCUT"),
        "cn_yoy": ("CN", "PROPERTY_PRICE_YOY"), "cn_cut": ("CN", "PROPERTY_COLL_HAIRCUT"),
    })
    own = segment_parameters(effective, {"npl": "NPL", "nplbase": "NPLBASE", "nplcov": "NPLCOV", "lgd": "LGD"},
                             base_only={"nplbase"}).withColumnRenamed("segment", "_seg")
    rows = with_scenarios(loans.withColumn("_seg", F.try_element_at(groups, F.col("bu_group"))))
    rows = with_parameters(with_parameters(rows, common), own, "_seg")
    mainland = F.col("bu_group").isin(*MAINLAND_GROUPS)
    value = F.when(mainland, (1 + F.col("cn_yoy")) * (1 - F.col("cn_cut"))).otherwise((1 + F.col("hk_yoy")) * (1 - F.col("hk_cut")))
    crm0, rwa0, weight, f = F.col("appl_crm_amt_hke"), F.col("risk_weighted_amt_hke"), F.col("appl_risk_weight"), ccf_factor()
    grown = crm0 * (1 + F.col("g"))
    k = impairment(grown, F.col("nplbase") + F.col("npl"), F.col("nplcov") * value, F.col("lgd"))
    today, base = F.col("_seg").isNull(), F.col("scenario") == 0
    stressed = lambda x: F.when(~today & ~base, x)
    crm = F.when(today, crm0).when(base, grown).otherwise(k["crm"])
    return rows.select(
        *keep, "scenario", crm.alias("crm"),
        F.when(today, F.try_divide(rwa0 * 100.0, weight)).otherwise(crm * f).alias("ead"),
        F.when(today, rwa0).when(base, rwa0 * (1 + F.col("g"))).otherwise(crm * weight / 100.0 * f).alias("rwa"),
        stressed(k["crm_npl"]).alias("crm_npl"), stressed(k["rwa_npl"] * f).alias("rwa_npl"),
        stressed(k["ia"] * f).alias("ia"), stressed(k["ead_npl"] * f).alias("ead_npl"),
    )
