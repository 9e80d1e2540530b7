"""Capital exposure fact operators.

Collateral summaries per account, capital-assessment attributes, guarantors,
ordered reclassification rules, asset class, business unit, the equal split
of repeated pre-mitigation amounts and stable slice identities.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, blank_null, clean_code, null_sum, row_hash, spread_key, upper_code
from creditlens.operators.tables import asc_last, number_within, pick_first
from creditlens.sources.tables import EXPOSURE_KEY, by_month

# Regulatory asset class of each portfolio code (Basel II standardised classes).
ASSET_CLASS_OF_PORT = {
    "01": ["Ia", "Ib", "Ic"],
    "02": ["II4", "II5"],
    "03": ["III"],
    "04": ["IV"],
    "05": ["V"],
    "06": ["VI"],
    "07": ["VII", "X19c"],
    "08": ["VIII", "VII15a", "VII16"],
    "09": ["VIIIa", "VIIIb"],
    "10": ["IX"],
    "11": ["X19a", "X19b", "X19d", "X19e", "20e"],
    "12": ["XI"],
    "13": ["XIII_22a", "VII15b"],
    "14": ["B10", "B11", "B12", "B14", "B15", "B18"],
}

# Fallback portfolio for unmapped codes, by counterparty type of the capital detail.
FALLBACK_PORT_OF_COUNTERPARTY = {"BANK": "IV", "PSE": "II4", "RSB": "VIIIb", "IND": "VIIIa", "CORP": "VI"}

# Business-unit groups used by the stress parameters and reports.
BU_GROUP = {
    "CBG": "WBG",
    "WBG-REF": "WBG-REF",
    "CBIC": "CBIC",
    "IBG": "IBG",
    "MBR": "IBG",
    "IBG-SGP": "IBG-SGP",
    "CARD": "PBG",
    "RBG": "PBG",
    "SCBF": "PBG",
    "RBG-BB": "PBG-BB",
    "CTU": "CTU",
    "FUND": "CTU",
    "TSY": "CTU",
}

DETAIL_ATTRIBUTES = [
    "icaap_bus_unit", "icaap_coll_typ", "icaap_cntr_typ", "icaap_prod_cd",
    "icaap_team_desc", "on_off_ind", "elim_lvl", "bal_ogl_acct", "alco_prod_cd",
]


def lookup(col: Column, mapping: dict[str, str]) -> Column:
    """Map a code through a literal dictionary; unknown codes give null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, col)


def class_of_port(port: Column) -> Column:
    """Asset class code of a trimmed portfolio code, null when unmapped."""
    return lookup(port, {p: cls for cls, ports in ASSET_CLASS_OF_PORT.items() for p in ports})


# ---------------------------------------------------------------- collateral

def account_collateral(allocations: DataFrame) -> DataFrame:
    """Per account across entities (and month): position, allocated, residual, uncovered and CMV."""
    a = allocations.withColumn("acct_key", acct_key("acct_id")).filter(F.col("acct_key").isNotNull())
    g = a.groupBy("acct_key", *by_month(a)).agg(
        F.sum("pos_amt_hke").alias("pos_amt"),
        F.sum("allocated_cmv_hke").alias("allocated"),
        F.sum("residual_cmv_hke").alias("residual"),
        F.sum("uncover_amt_hke").alias("uncovered"),
    )
    return g.withColumn("cmv", null_sum("allocated", "residual"))


COLLATERAL_GROUPS = {"all": None, "td": ["TD"], "dp": ["DP"], "py": ["PY", "P004"], "g1": ["G1"], "lc": ["LC"]}


def collateral_by_type(allocations: DataFrame) -> DataFrame:
    """Allocated, residual and total collateral per account for six type groups, floored at 0."""
    a = (
        allocations.withColumn("acct_key", acct_key("acct_id"))
        .filter(F.col("acct_key").isNotNull())
        .withColumn("_typ", upper_code("coll_typ"))
    )
    aggs = []
    for name, types in COLLATERAL_GROUPS.items():
        cond = F.lit(True) if types is None else F.col("_typ").isin(types)
        for measure, src in (("allocated", "allocated_cmv_hke"), ("residual", "residual_cmv_hke")):
            s = F.coalesce(F.sum(F.when(cond, F.col(src))), F.lit(0.0))
            aggs.append(F.greatest(F.lit(0.0), s).alias(f"{measure}_{name}"))
    g = a.groupBy("acct_key").agg(*aggs)
    cols = ["acct_key"]
    for name in COLLATERAL_GROUPS:
        g = g.withColumn(f"total_{name}", F.col(f"allocated_{name}") + F.col(f"residual_{name}"))
        cols += [f"allocated_{name}", f"residual_{name}", f"total_{name}"]
    return g.select(*cols)


# ------------------------------------------------------------- attributes

def unique_details(details: DataFrame) -> DataFrame:
    """One capital-detail row per eight-column key (null equal to null) and month, lowest row id."""
    return pick_first(details, [*EXPOSURE_KEY, *by_month(details)], [F.col("detail_row_id")], ["detail_row_id"] + DETAIL_ATTRIBUTES)


def attach_capital_attributes(exposures: DataFrame, details: DataFrame) -> DataFrame:
    """Exposures with the matched capital-detail attributes and a ``flag_icaap`` match flag."""
    d, keys = unique_details(details), [*EXPOSURE_KEY, *by_month(details)]
    d = d.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "detail_row_id", *DETAIL_ATTRIBUTES)
    cond = reduce(lambda a, b: a & b, [exposures[k].eqNullSafe(d[f"_d_{k}"]) for k in keys])
    drop = [c for c in DETAIL_ATTRIBUTES if c in exposures.columns]
    j = exposures.drop(*drop).join(d, cond, "left")
    return j.withColumn("flag_icaap", F.col("detail_row_id").isNotNull()).drop(
        "detail_row_id", *[f"_d_{k}" for k in keys]
    )


def attach_guarantors(exposures: DataFrame, guarantors: DataFrame) -> DataFrame:
    """Guarantor id and name on (collateral account, record, priority, facility), one per slice."""
    keys = ["coll_acct_id", "rec_nbr", "chg_pri_nbr", "fac_ref"]
    g = pick_first(
        guarantors.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])),
        keys,
        [asc_last("guartor_cust_sec_id"), asc_last("guartor_name_1"), asc_last("guartor_name_2")],
        ["guartor_cust_sec_id", "guartor_name_1", "guartor_name_2"],
    ).select(
        F.col("coll_acct_id").alias("_g_acct"), F.col("rec_nbr").alias("_g_rec"),
        F.col("chg_pri_nbr").alias("_g_pri"), F.col("fac_ref").alias("_g_fac"),
        F.col("guartor_cust_sec_id").alias("guarantor_id"),
        F.concat(F.col("guartor_name_1"), F.coalesce(F.col("guartor_name_2"), F.lit(""))).alias("guarantor_name"),
    )
    cond = (
        (spread_key("coll_acct_id", exposures) == g["_g_acct"]) & (exposures["coll_rec_nbr"] == g["_g_rec"])
        & (exposures["coll_chg_pri_nbr"] == g["_g_pri"]) & (exposures["fac_ref"] == g["_g_fac"])
    )
    return exposures.join(g, cond, "left").drop("_g_acct", "_g_rec", "_g_pri", "_g_fac")


# ----------------------------------------------------------- reclassify

def reclassify(exposures: DataFrame) -> DataFrame:
    """Ordered portfolio and risk-weight corrections per entity.

    Each rule reads the values left by the rules before it; ``flag_adj``
    keeps the code of the last rule applied and ``*_iw`` the trimmed input
    ports.  The risk-weighted amount is recomputed when a rule set a weight.
    """
    df = exposures.select(
        "*",
        upper_code("entity").alias("_ent"),
        clean_code("appl_cd").alias("_appl"),
        clean_code("acct_prod").alias("_prod"),
        clean_code("port_cd").alias("port_cd_iw"),
        clean_code("orig_port_cd").alias("orig_port_cd_iw"),
    )
    df = df.withColumns({
        "_port": F.col("port_cd_iw"), "_orig": F.col("orig_port_cd_iw"),
        "_short": F.coalesce(clean_code("short_term_claim_ind") == "Y", F.lit(False)),
        "_arw": F.col("appl_risk_weight"), "_orw": F.col("orig_risk_weight"),
        "_flag": F.lit(None).cast("string"), "_rw_set": F.lit(False),
    })
    kwvc = F.col("_ent").isin("KW", "VC")

    def rule(frame: DataFrame, code: str, cond: Column, sets: dict[str, Column], sets_rw: bool) -> DataFrame:
        cond = F.coalesce(cond, F.lit(False))
        upd = {k: F.when(cond, v).otherwise(F.col(k)) for k, v in sets.items()}
        upd["_flag"] = F.when(cond, F.lit(code)).otherwise(F.col("_flag"))
        if sets_rw:
            upd["_rw_set"] = F.col("_rw_set") | cond
        # evaluate every assignment against the values before this rule
        return frame.withColumns(upd)

    df = rule(df, "3.0001", kwvc & (F.col("_appl") == "OL") & F.col("_port").isin("DUMMY", "VI") & F.col("_short"),
              {"_short": F.lit(False)}, False)
    df = rule(df, "3", kwvc & (F.col("_appl") == "OL") & (F.col("_orig") == "DUMMY"),
              {"_port": F.lit("VI"), "_orig": F.lit("VI")}, False)
    df = rule(df, "5", kwvc & (F.col("_appl") == "CC") & (F.col("_port") == "DUMMY"),
              {"_port": F.lit("VIIIa"), "_orig": F.lit("VIIIa"), "_arw": F.lit(75.0), "_orw": F.lit(75.0)}, True)
    df = rule(df, "6", kwvc & (F.col("_port") == "VIIIa") & (F.col("_arw") == 75) & (F.col("_prod") == "MPA"),
              {"_port": F.lit("IX"), "_orig": F.lit("IX"), "_arw": F.lit(35.0), "_orw": F.lit(35.0)}, True)
    adjusted = (
        F.when(F.col("_arw") == 50, F.lit(20.0)).when(F.col("_arw") == 100, F.lit(50.0)).otherwise(F.col("_arw"))
    )
    df = rule(df, "8", kwvc & F.col("_short") & (F.col("_port") == "IV"),
              {"_arw": adjusted,
               "_orw": F.when(F.col("_orig") == "IV", adjusted).otherwise(F.col("_orw"))}, True)
    df = rule(df, "20", (F.col("_ent") == "CF") & (F.col("_orig") == "IX") & (F.col("_orw") == 75)
              & (F.col("orig_ltv_ratio").isNull() | (F.col("orig_ltv_ratio") <= 70)),
              {"_arw": F.lit(35.0), "_orw": F.lit(35.0)}, True)
    rwa = F.when(F.col("_rw_set"), F.col("appl_crm_amt_hke") * F.col("_arw") / 100.0).otherwise(
        F.col("risk_weighted_amt_hke")
    )
    return df.withColumns({
        "port_cd": F.col("_port"), "orig_port_cd": F.col("_orig"),
        "appl_risk_weight": F.col("_arw"), "orig_risk_weight": F.col("_orw"),
        "short_term": F.col("_short"), "rwa": rwa, "flag_adj": F.col("_flag"),
    }).drop("_ent", "_appl", "_prod", "_port", "_orig", "_short", "_arw", "_orw", "_flag", "_rw_set")


def correct_subsidiaries(reclassified: DataFrame) -> DataFrame:
    """The finance and mainland subsidiaries' own corrections, on top of ``reclassify``; adds ``deleted``.

    Short-term bank claims of the finance subsidiary get a weight of 50 if they were at 100 without collateral, else 20.
    The mainland subsidiary's derivatives are deleted, as the derivative sheet supplies them.
    """
    entity, port = upper_code("entity"), F.col("port_cd")
    claim = F.coalesce((entity == "CF") & F.col("short_term") & (port == "IV"), F.lit(False))
    bare = F.coalesce(F.col("orig_risk_weight") == 100, F.lit(False)) & blank_null("coll_acct_id").isNull()
    weight = F.when(bare, 50.0).otherwise(20.0)
    new = {"orig_port_cd": F.lit("IV"), "appl_risk_weight": weight, "orig_risk_weight": weight,
           "rwa": F.col("appl_crm_amt_hke") * weight / 100.0, "flag_adj": F.lit("8.1")}
    supplied = port.isin("B10", "B11", "B12", "B13", "B14", "B15", "B16", "B17")
    return reclassified.withColumns({
        **{name: F.when(claim, value).otherwise(F.col(name)) for name, value in new.items()},
        "deleted": F.coalesce((entity == "SZ") & supplied, F.lit(False)),
    })


def flag_intercompany(exposures: DataFrame, companies: DataFrame) -> DataFrame:
    """``elim_combined`` and ``elim_consolidated``: exposures to the bank's own group companies.

    ``companies`` lists names per booking entity and level. A name counts where it occurs in the counterparty's name, case
    ignored; combined ones on port VI, consolidated ones on ports that start with IV. Names are gathered per entity first,
    so each exposure stays one row.
    """
    name, level = F.lower(blank_null("name_part")), upper_code("level")
    names = companies.groupBy(upper_code("entity").alias("_entity")).agg(
        F.collect_set(F.when(level == "COMBINED", name)).alias("_combined"),
        F.collect_set(F.when(level == "CONSOLIDATED", name)).alias("_consolidated"),
    )
    held = F.lower("cust_name")
    port = clean_code("port_cd")
    found = lambda names: F.coalesce(F.exists(names, lambda x: F.contains(held, x)), F.lit(False))
    e = exposures.join(names, upper_code(exposures["entity"]) == names["_entity"], "left")
    return e.withColumns({
        "elim_combined": F.coalesce(port == "VI", F.lit(False)) & found("_combined"),
        "elim_consolidated": F.coalesce(port.startswith("IV"), F.lit(False)) & found("_consolidated"),
    }).drop("_entity", "_combined", "_consolidated")


def reporting_scope(exposures: DataFrame, companies: DataFrame) -> DataFrame:
    """Whether each corrected exposure (``deleted`` set) counts in the consolidated and in the solo report."""
    e = flag_intercompany(exposures, companies)
    combined = ~F.col("deleted") & ~F.col("elim_combined")
    own = F.coalesce(upper_code("entity").isin("KW", "VC"), F.lit(False))
    return e.withColumns({"in_consolidated": combined & ~F.col("elim_consolidated"), "in_solo": combined & own})


def large_exposures(exposures: DataFrame, k: int) -> DataFrame:
    """The ``k`` groups of connected customers with the highest exposure, ranked, with their share of all rows.

    Customers are connected by ``group_name``; without one, a customer is a group of its own. ``weighted`` holds the
    risk-weighted amount.
    """
    group, customer = F.upper(blank_null("group_name")), clean_code("cust_sec_id")
    rows = exposures.select(F.when(group.isNotNull(), "GROUP").otherwise("CUSTOMER").alias("kind"), F.coalesce(group, customer).alias("name"),
                            customer.alias("_customer"), "appl_crm_amt_hke", "weighted")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    groups = rows.groupBy("kind", "name").agg(F.count_distinct("_customer").alias("customers"), total("appl_crm_amt_hke").alias("crm"), total("weighted").alias("rwa"))
    order = [F.desc("crm"), "kind", "name"]
    top = groups.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", "kind", "name", "customers", "crm", "rwa", F.try_divide("crm", rows.agg(total("appl_crm_amt_hke")).scalar()).alias("share"))


# ----------------------------------------------------- class and business unit

def asset_class(exposures_with_detail: DataFrame) -> DataFrame:
    """Asset class from the portfolio code; unmapped codes get a fallback port.

    Expects the capital-detail attributes (``attach_capital_attributes``).
    """
    port = clean_code("port_cd")
    mapped = class_of_port(port)
    fallback = F.coalesce(
        lookup(upper_code("icaap_cntr_typ"), FALLBACK_PORT_OF_COUNTERPARTY),
        F.when(upper_code("appl_cd") == "CC", F.lit("VIIIa")),
        F.lit("X19e"),
    )
    return exposures_with_detail.withColumns({
        "asset_class": F.coalesce(mapped, F.lit("99")),
        "fallback_port": F.when(mapped.isNull(), fallback),
    })


def effective_class(asset_class_col: str = "asset_class", fallback_col: str = "fallback_port") -> Column:
    """Class used for routing: the fallback port's class when the port itself is unmapped."""
    return F.when(F.col(asset_class_col) == "99", F.coalesce(class_of_port(F.col(fallback_col)), F.lit("99"))).otherwise(
        F.col(asset_class_col)
    )


def business_unit(fact: DataFrame, real_estate_facilities: DataFrame | None = None) -> DataFrame:
    """Business unit and its group (``ind_bus_unit``, ``bu_group``).

    Supplied units take overrides in order (overseas system, business-banking
    team, retail small business on an unmapped port, remedial units by
    counterparty); missing units are inferred first-match; then the finance
    subsidiary, derivatives and listed real-estate facilities override.
    Expects ``asset_class``, ``fallback_port`` and the capital-detail attributes.
    """
    supplied = F.upper(blank_null("icaap_bus_unit"))
    cntr, appl, ent = upper_code("icaap_cntr_typ"), upper_code("appl_cd"), upper_code("entity")
    is_ = lambda condition: F.coalesce(condition, F.lit(False))
    bu = F.when(is_(appl == "OL"), F.lit("IBG")).otherwise(supplied)
    bu = F.when(is_(upper_code("icaap_team_desc").startswith("BUSINESS BANKING")), F.lit("RBG-BB")).otherwise(bu)
    bu = F.when(is_((F.col("asset_class") == "99") & (cntr == "RSB")), F.lit("RBG-BB")).otherwise(bu)
    bu = F.when(is_((supplied == "RAM") & (cntr == "CORP")), F.lit("CBG")).otherwise(bu)
    bu = F.when(is_((supplied == "RAM") & (cntr == "RSB")), F.lit("RBG-BB")).otherwise(bu)
    inferred = (
        F.when(ent == "SZ", "CBIC")
        .when(appl == "OL", "IBG")
        .when(appl == "CC", "RBG")
        .when(blank_null("prod_sys_cd").isNull() & blank_null("acct_id").isNull(), "CONSOL ADJ")
        .when(clean_code("cust_bk_group") == "1", "RBG")
        .otherwise("CBG")
    )
    bu = F.when(supplied.isNotNull(), bu).otherwise(inferred)
    bu = F.when(is_(ent == "CF"), F.lit("SCBF")).otherwise(bu)
    bu = F.when(effective_class() == "14", F.lit("CTU")).otherwise(bu)
    out = fact
    if real_estate_facilities is not None:
        listed = real_estate_facilities.select(blank_null("fac_ref").alias("_re_fac")).where("_re_fac is not null").distinct()
        out = out.join(listed, clean_code(out["fac_ref"]) == listed["_re_fac"], "left")
        bu = F.when(F.col("_re_fac").isNotNull(), F.lit("WBG-REF")).otherwise(bu)
    return out.withColumn("ind_bus_unit", bu).drop("_re_fac").withColumn("bu_group", unit_group("ind_bus_unit"))


def unit_group(unit: str) -> Column:
    return F.coalesce(lookup(F.col(unit), BU_GROUP), F.lit("OTHER"))


# ------------------------------------------------------------ amounts and ids

def allocate_pre_crm(exposures: DataFrame) -> DataFrame:
    """Split a repeated pre-mitigation amount equally over the slices that carry it.

    Slices are counted per (original port, account, amount), null ports equal to each other, with a hash aggregate and
    joined back. Rows without an account or amount join on a hash of their own, so they spread over all tasks and match
    nothing.
    """
    account = acct_key("acct_id")
    eligible = account.isNotNull() & F.col("orig_crm_amt_hke").isNotNull()
    group = F.struct(clean_code("orig_port_cd").alias("port"), account.alias("account"), F.col("orig_crm_amt_hke").alias("amount"),
                     F.when(~eligible, row_hash(exposures)).alias("row"))
    df = exposures.withColumn("_group", group)
    counts = df.filter(eligible).groupBy("_group").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    n = F.coalesce("_n", F.lit(1))
    return df.join(counts, "_group", "left").withColumns({"slice_count": n, "orig_crm_trn": F.col("orig_crm_amt_hke") / n}).drop("_group", "_n")


def flag_debt_securities(exposures: DataFrame) -> DataFrame:
    """``is_afs``: facility type AFS for the mainland entity, product AFS* elsewhere."""
    ent = upper_code("entity")
    sz = F.coalesce(ent == "SZ", F.lit(False))
    afs = F.when(sz, clean_code("fac_typ") == "AFS").otherwise(clean_code("acct_prod").startswith("AFS"))
    return exposures.withColumn("is_afs", F.coalesce(afs, F.lit(False)))


def stable_slice_id(exposures: DataFrame) -> DataFrame:
    """Number rows of each eight-column business key by row id and derive a slice id.

    The id is the SHA-256 of the key values (null marked distinctly) and the
    sequence number, so it is the same in every run and on any partitioning.
    """
    key = F.struct(*[F.col(k) for k in EXPOSURE_KEY])
    numbered = number_within(exposures, key, "extract_row_id", "key_seq", "key_size")
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(k).cast("string")), F.lit("n")) for k in EXPOSURE_KEY]
    ident = F.sha2(F.concat_ws("\u0001", *parts, F.col("key_seq").cast("string")), 256)
    return numbered.withColumn("slice_id", ident)


def rwa_movement(extract: DataFrame) -> DataFrame:
    """Change of the risk-weighted amount per entity and month, by new, closed, grown and re-weighted accounts.

    Every account's month is laid beside the one before by counting it twice, as the closing of its month and as the
    opening of the next, so one aggregate replaces a join of the extract with itself. Rows without an account are one
    account per entity.
    """
    month = F.last_day(F.to_date("as_of_dt"))
    own = extract.filter(F.col("as_of_dt").isNotNull()).groupBy(month.alias("month"), upper_code("entity").alias("entity"), acct_key("acct_id").alias("acct"))
    own = own.agg(F.coalesce(F.sum("appl_crm_amt_hke"), F.lit(0.0)).alias("x"), F.coalesce(F.sum("risk_weighted_amt_hke"), F.lit(0.0)).alias("r"))
    now = F.struct("month", F.col("x").alias("x1"), F.col("r").alias("r1"), F.lit(None).cast("double").alias("x0"), F.lit(None).cast("double").alias("r0"))
    after = F.struct(F.last_day(F.add_months("month", 1)).alias("month"), F.lit(None).cast("double").alias("x1"), F.lit(None).cast("double").alias("r1"),
                     F.col("x").alias("x0"), F.col("r").alias("r0"))
    both = own.select("entity", "acct", F.inline(F.array(now, after))).groupBy("month", "entity", "acct")
    both = both.agg(*[F.max(c).alias(c) for c in ("x1", "r1", "x0", "r0")])
    first, last = own.agg(F.min("month"), F.max("month")).first()
    new, closed = F.col("r0").isNull(), F.col("r1").isNull()
    volume = F.when(F.abs("x0") <= 0.005, 0.0).otherwise((F.col("x1") - F.col("x0")) * F.col("r0") / F.col("x0"))
    stayed = lambda x: F.when(~new & ~closed, x)
    total = lambda x, name: F.coalesce(F.sum(x), F.lit(0.0)).alias(name)
    return both.filter((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last))).groupBy("month", "entity").agg(
        total("r0", "opening"), total(F.when(new, F.col("r1")), "new_accounts"), total(F.when(closed, -F.col("r0")), "closed_accounts"),
        total(stayed(volume), "volume"), total(stayed(F.col("r1") - F.col("r0") - volume), "weight"), total("r1", "closing"))
