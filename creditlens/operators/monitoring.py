"""Basel III monitoring: pre-mitigation fact, maturity, quality, sector and spread-risk tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, clean_code
from creditlens.operators.tables import pick_first

DERIVATIVE_PORTS = [f"B{i}" for i in range(10, 19)]

# Sector of a facility usage code (after sovereign and financial tests).
SECTOR_OF_USAGE = {
    3: ["1010", "1020", "1040", "1050", "1060", "1070", "1100", "1110", "5000", "5100"],
    4: ["1030", "1080", "1090", "4030"],
    5: ["4010", "4011", "4012"],
    6: ["3000", "3010", "3011", "3012", "3020", "3030", "4000", "4020", "5500", "8552"],
}
# Risk-weight bands (upper bound closed) and maturity bands (lower bound closed), in years.
RW_BANDS = [0, 12, 20, 50, 75, 100, 425, 1250]
MATURITY_BANDS = [(1, "<1"), (5, "1-5"), (10, "5-10"), (20, "10-20")]


def pre_crm_fact(exposures: DataFrame) -> DataFrame:
    """One pre-mitigation amount per (balance type, account, original port) for system rows.

    Mortgage rows and rows without an account are kept whole.  ON uses the
    original amount, OFF converts it by the CCF, DERIV carries none.
    """
    port, orig = clean_code("port_cd"), clean_code("orig_port_cd")
    df = exposures.withColumns({
        "acct_key": acct_key("acct_id"),
        "balance": F.when(port.isin(DERIVATIVE_PORTS), "DERIV").when(port.startswith("B"), "OFF").otherwise("ON"),
        "source": F.when(F.coalesce(orig == "IX", F.lit(False)), "MORTGAGE").otherwise("SYSTEM"),
        "_orig": orig,
    })
    dedup = (F.col("source") == "SYSTEM") & F.col("acct_key").isNotNull()
    firsts = pick_first(df.filter(dedup), ["balance", "acct_key", "_orig"], [F.col("extract_row_id")],
                        ["extract_row_id"])
    kept = df.filter(dedup).join(firsts.select("extract_row_id"), "extract_row_id", "left_semi").unionByName(
        df.filter(~dedup))
    amount = (F.when(F.col("balance") == "ON", F.col("orig_crm_amt_hke"))
              .when(F.col("balance") == "OFF", F.col("orig_crm_amt_hke") * F.col("ccf") / 100.0))
    return kept.withColumn("amount", amount).withColumn("orig_port_cd", F.col("_orig")).drop("_orig")


def residual_maturity(pre: DataFrame, month_end: _dt.date) -> DataFrame:
    """Residual maturity in years with small matured and undated balances placed by rule."""
    d = F.lit(month_end)
    mat = F.to_date("acct_mat_dt")
    undated = mat.isNull() | F.year(mat).isin(1900, 9999)
    amt = F.col("amount")
    small = lambda hi: F.coalesce((amt > 0) & (amt <= hi), F.lit(False))
    remaining = ~undated & (mat > d)
    years = (F.when(remaining, F.datediff(mat, d) / 365.0)
             .when(~undated & small(50), 20.0).when(undated & small(500), 0.0)
             .when(undated & (clean_code("orig_port_cd") == "X19d"), 20.0).otherwise(0.0))
    reason = (F.when(remaining, "REMAINING").when(~undated & small(50), "MATURED_SMALL")
              .when(undated & small(500), "UNDATED_SMALL")
              .when(F.coalesce(undated & (clean_code("orig_port_cd") == "X19d"), F.lit(False)), "UNDATED_X19D")
              .otherwise("OTHER"))
    return pre.withColumns({"maturity_date": mat, "years": years, "reason": reason})


def quality_and_sector(rated_pre: DataFrame) -> DataFrame:
    """Investment grade (notch <= 10) or not, and one of seven sectors (first match)."""
    orig, sub, use = clean_code("orig_port_cd"), clean_code("cust_sub_typ_cd"), clean_code("fac_usage_cd")
    central = F.coalesce(sub.isin("31", "32", "33"), F.lit(False))
    sector = F.when(F.coalesce(orig.isin("Ia", "Ib", "Ic"), F.lit(False)) & ~central, 1).when(
        F.coalesce(orig.isin("IV", "V"), F.lit(False)) | central, 2)
    for s, codes in SECTOR_OF_USAGE.items():
        sector = sector.when(F.coalesce(use.isin(codes), F.lit(False)), s)
    sector = sector.otherwise(7)
    quality = F.when(F.coalesce(F.col("notch") <= 10, F.lit(False)), "IG").otherwise("HY_NR")
    return rated_pre.withColumns({"quality": quality, "sector": sector})


def maturity_band(years="years"):
    y = F.col(years)
    band = F.when(y < MATURITY_BANDS[0][0], MATURITY_BANDS[0][1])
    for hi, name in MATURITY_BANDS[1:]:
        band = band.when(y < hi, name)
    return band.otherwise("20+")


def rw_band(rw="appl_risk_weight"):
    r = F.col(rw)
    band = F.when(r.isNull(), F.lit(None).cast("string"))
    lo = None
    for hi in RW_BANDS:
        band = band.when(r <= hi, F.lit(f"<={hi}" if lo is None else f"{lo}-{hi}"))
        lo = hi
    return band.otherwise(F.lit(f">{RW_BANDS[-1]}"))


def rounded_amount(amount="amount"):
    """``int(amount + 0.5)`` toward zero, null as 0."""
    return (F.coalesce(F.col(amount), F.lit(0.0)) + 0.5).cast("long")


def spread_risk_by_maturity(table: DataFrame) -> DataFrame:
    """Rounded amounts by balance, maturity band, quality and sector."""
    t = table.filter(F.col("balance").isin("ON", "OFF")).withColumns(
        {"band": maturity_band(), "amount_r": rounded_amount()})
    return t.groupBy("balance", "band", "quality", "sector").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount_r").alias("total"))


# Portfolios left out of the spread-risk base: non-credit and cash items.
EXCLUDED_PORTS = ["X19b", "X19c", "X19d", "X19e", "20e"]


def spread_risk_tables(table: DataFrame) -> DataFrame:
    """All spread-risk views in one aggregate: (maturity x quality x sector), original weight band and currency.

    The view ``ALL`` holds every row; ``EXCLUDED`` repeats those that the return leaves out. One ``groupingSets`` aggregate
    produces every table, with balance totals.
    """
    port, rw = clean_code("orig_port_cd"), F.col("orig_risk_weight")
    excluded = F.coalesce(port.isin(EXCLUDED_PORTS) | ((port == "VIII") & rw.isin(0.0, 100.0)), F.lit(False))
    views = F.when(excluded, F.array(F.lit("ALL"), F.lit("EXCLUDED"))).otherwise(F.array(F.lit("ALL")))
    t = table.filter(F.col("balance").isin("ON", "OFF")).select(
        "balance", maturity_band().alias("band"), "quality", "sector", rw_band("orig_risk_weight").alias("rw_band"),
        clean_code("curr_cd").alias("currency"), F.explode(views).alias("view"), rounded_amount().alias("amount_r"),
    )
    by = {"MATURITY_QUALITY_SECTOR": ["band", "quality", "sector"], "RW_BAND": ["rw_band"], "CURRENCY": ["currency"], "TOTAL": []}
    columns = ["view", "balance", "band", "quality", "sector", "rw_band", "currency"]
    g = t.groupingSets([["view", "balance", *x] for x in by.values()], *columns).agg(
        F.grouping("band").alias("_band"), F.grouping("rw_band").alias("_rw"), F.grouping("currency").alias("_currency"),
        F.count(F.lit(1)).alias("row_count"), F.sum("amount_r").alias("total"))
    name = (F.when(F.col("_band") == 0, "MATURITY_QUALITY_SECTOR").when(F.col("_rw") == 0, "RW_BAND")
            .when(F.col("_currency") == 0, "CURRENCY").otherwise("TOTAL"))
    return g.select(name.alias("table"), *columns, "row_count", "total")


def cva_disclosure(derivs: DataFrame) -> DataFrame:
    """Derivative EAD by rated status with a total, and counterparties above elimination level 2.

    ``derivs`` carries ``rated`` (bool), ``ead`` and ``elim_lvl``.  Rows with
    an elimination level are left out of the EAD (intra-group); the
    counterparty count keeps only levels above 2.
    """
    live = derivs.filter(F.col("elim_lvl").isNull())
    by_flag = live.groupBy(F.when(F.col("rated"), "RATED").otherwise("UNRATED").alias("rated_status")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("ead"), F.lit(0.0)).alias("ead"))
    total = live.agg(F.lit("TOTAL").alias("rated_status"), F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum("ead"), F.lit(0.0)).alias("ead"))
    cps = derivs.filter(F.col("elim_lvl") > 2).agg(
        F.lit("COUNTERPARTIES_ELIM_GT2").alias("rated_status"), F.count_distinct(clean_code("cust_sec_id")).alias("rows"),
        F.lit(None).cast("double").alias("ead"))
    return by_flag.unionByName(total).unionByName(cps)
