"""Non-bank loan book operators: loan fact, watch-list matching, NPL ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, app_key, blank_null, clean_code, plain_number, upper_code
from creditlens.operators.tables import asc_first, pick_first

CLASSIFIED = ["SS", "DF", "LS", "LL"]


def _watch_by(watch: DataFrame, key_col, name: str) -> DataFrame:
    """Lowest-numbered watch-list row per non-blank key."""
    w = watch.withColumn(name, key_col).filter(F.col(name).isNotNull())
    return pick_first(w, [name], [F.col("list_row_id")], ["list_row_id", "loan_class_cd", "orig_bu_new"])


def build_loan_fact(loans: DataFrame, watch: DataFrame) -> DataFrame:
    """One row per account: retail book first, then lowest row id; class and BU from the watch list.

    A watch-list entry matches by customer first, else by account; its
    business unit and class override the book's.
    """
    l = loans.withColumn("acct_key", acct_key("acct_id", empty_as_null=False))
    keep = ["loan_row_id", "report_month", "book", "cust_sec_id", "prod_typ", "prin_hke", "bus_unit",
            "loan_class_cd", "collection_ind", "on_off_ind"]
    order = [F.when(clean_code("book") == "PBG", 0).otherwise(1), F.col("loan_row_id")]
    l = pick_first(l, ["acct_key"], order, keep)
    w = watch.filter(blank_null("orig_bu_new").isNotNull())
    by_cust = _watch_by(w, blank_null("cust_sec_id"), "_wk").select(
        F.col("_wk").alias("_c_key"), F.col("loan_class_cd").alias("_c_cls"), F.col("orig_bu_new").alias("_c_bu"))
    by_acct = _watch_by(w, acct_key("acct_id"), "_wk").select(
        F.col("_wk").alias("_a_key"), F.col("loan_class_cd").alias("_a_cls"), F.col("orig_bu_new").alias("_a_bu"))
    j = l.join(by_cust, clean_code(l["cust_sec_id"]) == by_cust["_c_key"], "left")
    j = j.join(by_acct, j["acct_key"] == by_acct["_a_key"], "left")
    hit_cust = F.col("_c_key").isNotNull()
    hit_acct = F.col("_a_key").isNotNull()
    w_cls = F.when(hit_cust, F.col("_c_cls")).when(hit_acct, F.col("_a_cls"))
    w_bu = F.when(hit_cust, F.col("_c_bu")).when(hit_acct, F.col("_a_bu"))
    loan_class = F.coalesce(F.upper(blank_null(w_cls)), F.upper(blank_null("loan_class_cd")), F.lit("PA"))
    deleted = (
        F.coalesce(clean_code("collection_ind") == "Y", F.lit(False))
        | F.col("prin_hke").isNull() | (F.col("prin_hke") <= 0)
        | F.coalesce(upper_code("on_off_ind") == "OFF", F.lit(False))
    )
    return j.select(
        "acct_key", "report_month", "book", "cust_sec_id", "prod_typ", "prin_hke",
        loan_class.alias("loan_class"),
        loan_class.isin(CLASSIFIED).alias("classified"),
        F.coalesce(w_bu, clean_code("bus_unit")).alias("bu"),
        deleted.alias("deleted"),
    )


def npl_ratios(fact: DataFrame) -> DataFrame:
    """Classified principal over principal per BU and for retail, mortgage and total groups.

    Each loan is exploded into the groups it belongs to and one aggregate
    computes every ratio.
    """
    live = fact.filter(~F.col("deleted"))
    groups = F.array(
        F.struct(F.lit("BU").alias("group_kind"), F.col("bu").alias("group_name")),
        F.when(clean_code("book") == "PBG", F.struct(F.lit("RETAIL").alias("group_kind"), F.lit("RETAIL").alias("group_name"))),
        F.when(clean_code("prod_typ") == "MORT", F.struct(F.lit("MORTGAGE").alias("group_kind"), F.lit("MORTGAGE").alias("group_name"))),
        F.struct(F.lit("TOTAL").alias("group_kind"), F.lit("TOTAL").alias("group_name")),
    )
    m = live.select(F.explode(F.filter(groups, lambda g: g.isNotNull())).alias("g"), "prin_hke", "classified")
    agg = m.groupBy(F.col("g.group_kind").alias("group_kind"), F.col("g.group_name").alias("group_name")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("prin_hke").alias("principal"),
        F.coalesce(F.sum(F.when(F.col("classified"), F.col("prin_hke"))), F.lit(0.0)).alias("classified_principal"),
    )
    return agg.withColumn(
        "npl_ratio", F.when(F.col("principal") != 0, F.col("classified_principal") / F.col("principal"))
    )


def npl_report(fact: DataFrame, collateral: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Principal, collateral and deposit collateral by BU x classified, with BU and overall totals, for each value of ``by``."""
    live = fact.filter(~F.col("deleted"))
    c = collateral.select(F.col("acct_key").alias("_ck"), "total_all", "total_dp")
    j = live.join(c, live["acct_key"] == c["_ck"], "left").select(
        *by, "bu", F.when(F.col("classified"), "Y").otherwise("N").alias("_cls"), "prin_hke",
        F.coalesce("total_all", F.lit(0.0)).alias("_coll"), F.coalesce("total_dp", F.lit(0.0)).alias("_dep"),
    )
    cube = j.groupingSets([[*by, "bu", "_cls"], [*by, "bu"], [*by, "_cls"], [*by]], *by, "bu", "_cls").agg(
        (2 * F.grouping("bu") + F.grouping("_cls")).alias("_gid"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("prin_hke").alias("principal"),
        F.sum("_coll").alias("collateral"),
        F.sum("_dep").alias("deposit_collateral"),
    )
    bu = F.when(F.col("_gid").isin(2, 3), F.lit("TOTAL")).otherwise(F.col("bu"))
    cls = F.when(F.col("_gid").isin(1, 3), F.lit("ALL")).otherwise(F.col("_cls"))
    return cube.select(*by, bu.alias("bu"), cls.alias("classified"), "accounts", "principal", "collateral",
                       "deposit_collateral")


#: Retail units of the mainland branches and of the finance subsidiary.
MAINLAND_UNITS, FINANCE_UNITS = ["BJ", "SH", "SZ"], ["HKCBF"]


def npl_views(fact: DataFrame, collateral: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """``npl_report`` for the whole book and for parts of it, in one pass, with the part as ``view``.

    The parts are the wholesale and the retail book, the wholesale book without the customers in ``apart``, and the retail
    book without the mainland branches, and without them and the finance subsidiary.
    """
    retail, unit = F.coalesce(clean_code("book") == "PBG", F.lit(False)), F.coalesce(clean_code("bu"), F.lit(""))
    parts = {
        "ALL": F.lit(True), "WHOLESALE": ~retail, "WHOLESALE_REST": ~retail & ~F.coalesce(clean_code("cust_sec_id").isin(*apart), F.lit(False)),
        "RETAIL": retail, "RETAIL_LOCAL": retail & ~unit.isin(MAINLAND_UNITS), "RETAIL_BANK": retail & ~unit.isin(MAINLAND_UNITS + FINANCE_UNITS),
    }
    found = F.filter(F.array(*[F.when(x, F.lit(name)) for name, x in parts.items()]), lambda x: x.isNotNull())
    return npl_report(fact.withColumn("view", F.explode(found)), collateral, ["view"])


def wholesale_watch_match(loans: DataFrame, watch: DataFrame) -> DataFrame:
    """How each non-retail loan matches the watch list: CUSTOMER, ACCOUNT or NONE."""
    l = loans.filter(clean_code("book") != "PBG").select(
        "loan_row_id", clean_code("cust_sec_id").alias("_cust"), acct_key("acct_id").alias("_acct"))
    w = watch.filter(blank_null("loan_class_cd").isNotNull())
    by_cust = _watch_by(w, blank_null("cust_sec_id"), "_wk").select(
        F.col("_wk").alias("_c_key"), F.col("loan_class_cd").alias("_c_cls"), F.col("orig_bu_new").alias("_c_bu"))
    by_acct = _watch_by(w, acct_key("acct_id"), "_wk").select(
        F.col("_wk").alias("_a_key"), F.col("loan_class_cd").alias("_a_cls"), F.col("orig_bu_new").alias("_a_bu"))
    j = l.join(by_cust, l["_cust"] == by_cust["_c_key"], "left").join(by_acct, F.col("_acct") == by_acct["_a_key"], "left")
    hit_c, hit_a = F.col("_c_key").isNotNull(), F.col("_a_key").isNotNull()
    return j.select(
        "loan_row_id",
        F.when(hit_c, "CUSTOMER").when(hit_a, "ACCOUNT").otherwise("NONE").alias("match"),
        upper_code(F.when(hit_c, F.col("_c_cls")).when(hit_a, F.col("_a_cls"))).alias("watch_class"),
        clean_code(F.when(hit_c, F.col("_c_bu")).when(hit_a, F.col("_a_bu"))).alias("watch_bu"),
    )


def unmatched_watchlist(watch: DataFrame, loans: DataFrame) -> DataFrame:
    """Watch-list entries that match no loan of the month by customer or by account."""
    w = watch.filter(blank_null("cust_sec_id").isNotNull() | acct_key("acct_id").isNotNull())
    custs = loans.select(blank_null("cust_sec_id").alias("_lc")).filter(F.col("_lc").isNotNull()).distinct()
    accts = loans.select(acct_key("acct_id").alias("_la")).filter(F.col("_la").isNotNull()).distinct()
    w = w.join(custs, blank_null(w["cust_sec_id"]) == custs["_lc"], "left_anti")
    w = w.join(accts, acct_key(w["acct_id"]) == accts["_la"], "left_anti")
    return w.select("list_row_id", "cust_sec_id", "acct_id", "name", "loan_class_cd", "orig_bu_new")


def retail_loan_exclusions(loans: DataFrame) -> DataFrame:
    """Retail loans with product group, last-wins delete reason and unsecured-loan flag."""
    l = loans.filter(clean_code("book") == "PBG")
    reason = F.lit(None).cast("string")
    rules = [
        ("COLLECTION", clean_code("collection_ind") == "Y"),
        ("NON_POSITIVE", F.col("prin_hke").isNull() | (F.col("prin_hke") <= 0)),
        ("OFF_BALANCE", upper_code("on_off_ind") == "OFF"),
        ("STAFF", (clean_code("staff_ind") == "Y") | (clean_code("prod_typ") == "STAFF")),
    ]
    for code, cond in rules:
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(reason)
    typ = clean_code("prod_typ")
    group = F.when(typ.isin("CARD", "MORT", "PIL", "TAXI"), typ).otherwise(F.lit("OTHER"))
    return l.select("loan_row_id", "acct_id", group.alias("product_group"), reason.alias("delete_reason")).withColumn(
        "pul", (F.col("product_group") == "PIL") & F.col("delete_reason").isNull()
    )


def loan_affordability(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Debt-service ratio, income and bureau score from each card or personal loan's application."""
    l = loans.filter(blank_null("napsref").isNotNull()).select(
        "loan_row_id", "napsref", plain_number("dsr_text").alias("dsr"), app_key("napsref").alias("_app"))
    a = pick_first(
        applications.withColumn("_app", app_key("napsref")), ["_app"], [asc_first("napsref")],
        ["apr_inc", "ade_inc", "bureau_score"],
    ).select(F.col("_app").alias("_a_app"), F.lit(True).alias("_hit"), "apr_inc", "ade_inc", "bureau_score")
    j = l.join(a, l["_app"] == a["_a_app"], "left")
    return j.select(
        "loan_row_id", "napsref", "dsr",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("app_matched"),
        F.coalesce("apr_inc", "ade_inc").alias("income"),
        "bureau_score",
    )


def month_gaps(df: DataFrame, keys: list[str], month_col) -> DataFrame:
    """First and last date as stored, months present and months missing inside the span, per key."""
    g = df.withColumn("_d", month_col).groupBy(*keys).agg(
        F.min("_d").alias("first_month"), F.max("_d").alias("last_month"),
        F.count_distinct(F.trunc("_d", "month")).cast("int").alias("months_present"),
        F.count(F.lit(1)).alias("row_count"),
    )
    span = (F.year("last_month") - F.year("first_month")) * 12 + F.month("last_month") - F.month("first_month") + 1
    return g.withColumn("months_missing", (span - F.col("months_present")).cast("int"))


def delinquency_roll_rates(loans: DataFrame) -> DataFrame:
    """Share of retail accounts that move from one delinquency bucket to another within a month.

    Each account counts once a month (lowest row id) and is paired with its row of the next calendar month; without one it
    is ``GONE``. The latest month has no next one and only serves as a target.
    """
    row = F.struct("loan_row_id", F.coalesce(F.upper(blank_null("delq_bucket")), F.lit("UNKNOWN")).alias("bucket"),
                   clean_code("prod_typ").alias("product"), F.coalesce("prin_hke", F.lit(0.0)).alias("principal"))
    own = loans.filter(clean_code("book") == "PBG").select(F.last_day("report_month").alias("month"), acct_key("acct_id").alias("acct"), row.alias("row"))
    own = own.filter("acct is not null and month is not null").groupBy("month", "acct").agg(F.min("row").alias("row"))
    last = own.agg(F.max("month")).first()[0]
    following = own.select(F.last_day(F.add_months("month", -1)).alias("month"), "acct", F.col("row.bucket").alias("to_bucket"))
    pairs = own.filter(F.col("month") < F.lit(last)).join(following, ["month", "acct"], "left")
    moved = pairs.groupBy("month", F.col("row.product").alias("product"), F.col("row.bucket").alias("from_bucket"),
                          F.coalesce("to_bucket", F.lit("GONE")).alias("to_bucket"))
    moved = moved.agg(F.count(F.lit(1)).alias("accounts"), F.sum("row.principal").alias("principal"))
    start = Window.partitionBy("month", "product", "from_bucket")
    return moved.withColumn("rate", F.col("accounts") / F.sum("accounts").over(start))
