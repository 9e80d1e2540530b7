"""Application scorecard operators.

Applications from two systems are aligned, given features and policy
exclusions; monthly card and loan snapshots are flagged, reduced to one
per application and month, numbered by month on book and summarised into
outcomes.  Per-application histories are bounded by the calendar (one row
per month on book), so collecting one application's months is safe.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import app_key, blank_null, clean_code, null_sum, upper_code
from creditlens.functions.lineage import materialised
from creditlens.operators.tables import asc_first, asc_last, desc_first, frequency, pick_first

def _yes(col) -> Column:
    return F.coalesce(upper_code(col) == "Y", F.lit(False))


def kept_reasons(col: str = "decline_reasons") -> Column:
    """Decline reason codes trimmed, blanks dropped, sorted (repeats kept)."""
    return F.array_sort(F.filter(F.transform(F.col(col), lambda x: F.trim(x)), lambda x: x.isNotNull() & (x != "")))


def decline_reason_list(apps: DataFrame) -> DataFrame:
    """One sorted, space-separated list of decline reasons per application that has any."""
    r = apps.select("napsref", kept_reasons().alias("_r")).filter(F.size("_r") > 0)
    return r.select("napsref", F.array_join("_r", " ").alias("reasons"), F.size("_r").alias("reason_count"))


def common_codes(mapping: DataFrame) -> Column:
    """The code list of both application systems as one map, for ``common_code``.

    The list is typed by people and has a few dozen rows. Of an entry that is restated, the last one (``entry_id``) counts.
    """
    key = F.concat_ws("|", *[upper_code(c) for c in ("app_system", "field", "code")])
    entries = mapping.where(blank_null("code").isNotNull()).groupBy(key.alias("key")).agg(F.max(F.struct("entry_id", blank_null("common_code").alias("to"))).alias("last"))
    return entries.agg(F.map_from_entries(F.collect_list(F.struct("key", "last.to")))).scalar()


def harmonise_applications(apps: DataFrame, mapping: DataFrame, keep=()) -> DataFrame:
    """Both systems' applications in common codes, with decline reasons attached and columns to ``keep``.

    ``mapping`` says which common code each system's own code stands for, per field. A code without one becomes null.
    """
    apps = apps.withColumn("_codes", common_codes(mapping))

    def common(field: str, col: str) -> Column:
        return F.try_element_at("_codes", F.concat_ws("|", upper_code("app_system"), F.lit(field), F.coalesce(upper_code(col), F.lit("")))).alias(field.lower())

    reasons = kept_reasons()
    return apps.select(
        "napsref", app_key("napsref").alias("app"), upper_code("app_system").alias("app_system"),
        clean_code("ccardtyp").alias("ccardtyp"),
        common("PRODUCT", "ccardtyp"),
        "dapp_rec", "dbirth", "kage",
        common("DECISION", "cresult"),
        upper_code("cclass").alias("cclass"),
        upper_code("cinctyp").alias("cinctyp"),
        *[common(x.upper(), x) for x in ("marital", "nationality", "education")],
        _yes("nstaff").alias("staff"), _yes("fvip").alias("vip"), _yes("cfraud").alias("fraud"),
        _yes("cbankrupt").alias("bankrupt"), _yes("cincproof").alias("income_proof"),
        F.array_join(reasons, " ").alias("reasons"), F.size(reasons).alias("reason_count"),
        "apr_inc", "ade_inc", "amthinst", "ahousing", "aother_inc", "acrtlmt", "areqlnamt", "anewlmt",
        "xtotcr1", "xtotused1", "xtotinst1", "xextdebt", "bureau_score", *keep,
    )


def application_features(apps: DataFrame) -> DataFrame:
    """Age, revolving payment, total debt, debt-to-income and adjusted decision."""
    used, limit = F.col("xtotused1"), F.col("xtotcr1")
    revolving = (
        F.when(limit.isNull(), 0.04 * used)
        .when((used > limit) | (used < 0.8 * limit), 0.04 * used)
        .otherwise(0.04 * limit)
    )
    debt = null_sum(revolving, F.col("xtotinst1"), F.col("ahousing"), 0.04 * F.col("anewlmt"))
    dti = F.when(F.col("apr_inc") != 0, debt / F.col("apr_inc") * 100.0)
    decision = clean_code("cresult")
    no_reason = F.coalesce(F.size(kept_reasons()), F.lit(0)) == 0
    decision = F.when((decision == "D") & no_reason, F.lit("C")).otherwise(decision)
    return apps.select(
        "*",
        (F.year("dapp_rec") - F.year("dbirth")).alias("age"),
        revolving.alias("revolving"), debt.alias("debt"), dti.alias("dti"), decision.alias("decision"),
    )


#: Exclusion code of each decline reason: missing information (200), income (222, 223), negative records (242), bankruptcy
#: (280), poor conduct (300, 301), total exposure (321) and suspected fraud (340).
EXCLUSION_OF_REASON = {"33": 200, "37": 222, "54": 223, "01": 242, "02": 280, "13": 300, "32": 301, "38": 321, "36": 340}


def application_exclusions(features: DataFrame, of_reason: dict[str, int] = EXCLUSION_OF_REASON) -> DataFrame:
    """Lowest policy exclusion code (120-341) that holds for each application; null when none does.

    ``of_reason`` gives the code of each decline reason. Exclusions that rest on supplementary-card, deviation, blacklist
    or public-record fields are not tested, as applications carry no such columns.
    """
    reasons = F.concat_ws(" ", kept_reasons())
    cls, inc = upper_code("cclass"), upper_code("cinctyp")
    rules = {
        120: cls == "S", 121: _yes("nstaff"), 140: cls == "V", 141: _yes("fvip"), 160: cls == "P", 161: inc == "T7",
        180: ~F.coalesce(F.col("age").between(18, 65), F.lit(False)), 220: blank_null("cinctyp").isNull(),
        221: upper_code("cincproof") == "N", 281: _yes("cbankrupt"), 341: _yes("cfraud"),
        **{code: reasons.contains(reason) for reason, code in of_reason.items()},
    }
    return features.withColumn("exclusion", F.coalesce(*[F.when(rules[code], F.lit(code)) for code in sorted(rules)]))


# -------------------------------------------------------------- performance

def performance_flags(perf: DataFrame) -> DataFrame:
    """Bad, indeterminate and excluded reason codes of each monthly snapshot (first match)."""
    p = perf.filter(blank_null("napsref").isNotNull()).withColumn("app", app_key("napsref"))
    blk = F.coalesce(F.col("cpriblk"), F.lit(""))
    has = blk.contains
    card = F.coalesce(F.col("src") == "CRD", F.lit(False))
    d, c = F.col("kdaydelq"), F.col("kcycdue")
    t = lambda x: F.coalesce(x, F.lit(False))
    bad = (
        F.when(t(d >= 90) | t(c >= 5), 100).when(has("O"), 200).when(has("Y"), 201)
        .when(has("U") & t(F.col("acurbal") > 0), 202).when(has("G"), 203).when(has("B"), 204)
    )
    ind = (
        F.when(card & has("A"), 200).when(t(d >= 60) | t(c >= 4), 201).when(card & has("J"), 202)
        .when(card & has("Q"), 203).when(has("X"), 204)
    )
    excl = (
        F.when(t(F.col("cstatus").contains("4")), 1)
        .when(t(F.trim("ncustalt").try_cast("double") > 0), 2)
        .when(has("Z"), 100).when(has("F"), 101).when(card & has("L"), 103)
    )
    return p.withColumns({"bad": bad, "ind": F.when(bad.isNull(), ind), "excl": excl})


def month_of_yyyymm(col: str) -> Column:
    return F.to_date(F.lpad(F.col(col).cast("string"), 6, "0"), "yyyyMM")


def performance_panel(flags: DataFrame) -> DataFrame:
    """One snapshot per application and month with month on book.

    Non-excluded rows are preferred, then the lowest status and card and the
    worst delinquency and balance.  Month on book counts calendar months from
    the application's first month, so gaps keep their numbers.
    """
    f = flags.withColumn("month", month_of_yyyymm("rpt_mth"))
    keep = ["src", "ncard", "kdaydelq", "kcycdue", "acurbal", "bad", "ind", "excl", "cstatus", "rpt_mth"]
    order = [asc_first("excl"), asc_first("cstatus"), asc_first("ncard"), desc_first("kdaydelq"),
             desc_first("acurbal"), asc_first("src"), asc_first("kcycdue"), asc_first("bad"), asc_first("ind")]
    one = pick_first(f, ["app", "month"], order, keep)
    first = one.groupBy("app").agg(F.min("month").alias("_first"))
    j = one.join(first, "app")
    mob = (F.year("month") - F.year("_first")) * 12 + F.month("month") - F.month("_first") + 1
    return j.withColumn("mob", mob.cast("int")).drop("_first")


def performance_duplicates(flags: DataFrame) -> DataFrame:
    """Application-months with more than one snapshot."""
    f = flags.withColumn("month", month_of_yyyymm("rpt_mth"))
    g = f.groupBy("app", "month").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("ncard").alias("cards"))
    return g.filter(F.col("row_count") > 1)


def performance_summary(panel: DataFrame) -> DataFrame:
    """Span, month count, worst delinquency and sources of each application's history."""
    return panel.groupBy("app").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"), F.max("mob").alias("max_mob"),
        F.max("kdaydelq").alias("worst_delq"),
        F.array_join(F.array_sort(F.collect_set("src")), ",").alias("sources"),
    )


def performance_history_wide(panel: DataFrame) -> DataFrame:
    """Delinquency days, cycles due and balance as lists indexed by month on book."""
    g = panel.groupBy("app").agg(
        F.max("mob").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("mob", F.struct("kdaydelq", "kcycdue", "acurbal")))).alias("_h"),
    )
    pos = F.sequence(F.lit(1), F.col("n"))
    at = lambda i: F.try_element_at(F.col("_h"), i)
    return g.select(
        "app", "n",
        F.transform(pos, lambda i: at(i)["kdaydelq"]).alias("delq"),
        F.transform(pos, lambda i: at(i)["kcycdue"]).alias("cycles"),
        F.transform(pos, lambda i: at(i)["acurbal"]).alias("balance"),
    )


def panel_outcomes(panel: DataFrame) -> DataFrame:
    sixty = F.coalesce(F.col("kdaydelq") >= 60, F.lit(False)) | F.coalesce(F.col("kcycdue") >= 4, F.lit(False))
    return panel.groupBy("app").agg(
        F.min(F.when(F.col("bad").isNotNull(), F.col("mob"))).alias("first_bad"),
        F.min(F.when(F.col("ind").isNotNull(), F.col("mob"))).alias("first_ind"),
        F.try_element_at(F.array_sort(F.collect_list(F.when(sixty, F.col("mob")))), F.lit(2)).alias("second_60"),
        F.max(F.col("excl").isNotNull()).alias("ever_excluded"),
    )


def application_outcomes(apps: DataFrame, panel: DataFrame) -> DataFrame:
    """Applications fully joined to their performance outcomes with a match status."""
    a = apps.select(app_key("napsref").alias("app")).distinct().withColumn("_in_a", F.lit(True))
    o = panel_outcomes(panel).withColumn("_in_p", F.lit(True))
    j = a.join(o, "app", "full")
    status = F.when(F.col("_in_a") & F.col("_in_p"), "BOTH").when(F.col("_in_a"), "APP_ONLY").otherwise("PERF_ONLY")
    return j.select("app", status.alias("status"), "first_bad", "first_ind", "second_60", "ever_excluded")


def bad_reason_frequency(panel: DataFrame) -> DataFrame:
    """Frequency of BAD/IND reason codes (and GOOD) over the panel with percent and cumulative percent."""
    outcome = (
        F.when(F.col("bad").isNotNull(), F.concat(F.lit("BAD "), F.col("bad").cast("string")))
        .when(F.col("ind").isNotNull(), F.concat(F.lit("IND "), F.col("ind").cast("string")))
        .otherwise(F.lit("GOOD"))
    )
    return frequency(panel.select(outcome.alias("outcome")), "outcome")


def development_sample(features: DataFrame, outcomes: DataFrame, start: _dt.date, end: _dt.date,
                       window: int = 12) -> DataFrame:
    """Personal-loan applications received strictly between the dates, labelled and excluded first-match.

    ``features`` carries ``decision`` and ``exclusion``; bad and indeterminate
    count only within ``window`` months on book.  Exclusions: 2 policy,
    3 declined or cancelled, 4 no performance, 5 performance exclusion of a
    non-bad, 6 indeterminate non-bad.
    """
    f = features.filter(
        F.col("ccardtyp").isin("PIL", "PLC") & (F.col("dapp_rec") > F.lit(start)) & (F.col("dapp_rec") < F.lit(end))
    ).withColumn("app", app_key("napsref"))
    o = outcomes.filter(F.col("status") != "PERF_ONLY").drop("status")
    j = f.join(o.withColumn("_perf", F.lit(True)), "app", "left")
    in_window = lambda c: F.coalesce((F.col(c) > 0) & (F.col(c) <= window), F.lit(False))
    bad, ind = in_window("first_bad"), in_window("first_ind")
    excluded = (
        F.when(F.col("exclusion").isNotNull(), 2)
        .when(F.col("decision").isin("D", "C"), 3)
        .when(F.col("_perf").isNull(), 4)
        .when(~bad & F.coalesce(F.col("ever_excluded"), F.lit(False)), 5)
        .when(~bad & ind, 6)
    )
    return j.withColumns({
        "ind_bad": bad.cast("int"), "ind_indeterminate": ind.cast("int"), "sample_exclusion": excluded,
    }).drop("_perf")


#: Predictor names of the model input, by source column. The other names up to x_38 stand for fields that applications
#: don't carry, such as sex, dependants, occupation, tenor and bureau enquiry counts.
PREDICTORS = {
    "education": "x_01", "marital": "x_05", "kage": "x_11", "bureau_score": "x_13", "xtotinst1": "x_19",
    "xtotcr1": "x_20", "xtotused1": "x_21", "amthinst": "x_28", "ade_inc": "x_29", "apr_inc": "x_30",
    "acrtlmt": "x_31", "dti": "x_32", "debt": "x_33", "aother_inc": "x_35", "areqlnamt": "x_36",
    "cclass": "x_40", "cinctyp": "x_41", "nationality": "x_42", "age": "x_02",
}


def model_matrix(sample: DataFrame) -> DataFrame:
    """Renamed predictors, two debt ratios and coarsened codes for accepted, non-excluded applications."""
    s = sample.filter((F.col("decision") == "A") & F.col("sample_exclusion").isNull())
    # external debt against the income left after the housing instalment
    num = null_sum(F.col("xtotinst1"), F.col("xtotused1"), -F.col("aother_inc"))
    den = null_sum(F.greatest("apr_inc", "ade_inc"), -F.col("amthinst"))
    x81 = F.try_divide(num, den)
    x81 = F.when(x81 > 0, x81)
    lim = F.greatest(F.col("acrtlmt"), F.col("areqlnamt"))
    x82 = F.try_divide(F.col("xtotcr1"), lim)
    x82 = F.when(x82 != 0, x82)
    cols = [F.col(src).alias(x) for src, x in PREDICTORS.items()]
    coarse = [F.substring(F.col(c), 1, 1).alias(f"{PREDICTORS[c]}_c") for c in ("cclass", "cinctyp", "education")]
    return s.select("app", "ind_bad", *cols, *coarse, x81.alias("x_81"), x82.alias("x_82"))


def vintage_bad_rates(apps: DataFrame, panel: DataFrame) -> DataFrame:
    """Share of each quarter's accepted applications that has gone bad, by month on book.

    An application counts as long as its history lasts, and stays bad once it was. Applications are counted by quarter,
    product, length of history and first bad month before they are spread over the months.
    """
    accepted = apps.filter(clean_code("cresult") == "A").withColumn("app", app_key("napsref"))
    first = pick_first(accepted, ["app"], [asc_last("dapp_rec"), asc_last("napsref")], ["dapp_rec", "ccardtyp"])
    history = panel.groupBy("app").agg(F.max("mob").alias("last_mob"), F.min(F.when(F.col("bad").isNotNull(), F.col("mob"))).alias("first_bad"))
    vintage = F.trunc("dapp_rec", "quarter").alias("vintage")
    alike = first.join(history, "app").groupBy(vintage, clean_code("ccardtyp").alias("product"), "last_mob", "first_bad").agg(F.count(F.lit(1)).alias("n"))
    months = alike.filter(F.col("last_mob") >= 1).withColumn("mob", F.explode(F.sequence(F.lit(1), F.col("last_mob").cast("int"))))
    bad = F.when(F.col("first_bad") <= F.col("mob"), F.col("n")).otherwise(0)
    out = months.groupBy("vintage", "product", "mob").agg(F.sum("n").alias("accounts"), F.sum(bad).alias("bad"))
    return out.withColumn("bad_rate", F.col("bad") / F.col("accounts"))


#: Predictors of the application system that are coarsened to their first character, and the codes that stay whole.
COARSE, WHOLE = ["coccup", "cpost", "ccamp"], ["1B2", "2B3", "281"]


def text_attributes(col: str) -> Column:
    code = F.upper(blank_null(col))
    return F.when(code.isin(WHOLE) if col == "cpost" else F.lit(False), code).otherwise(F.substring(code, 1, 1)) if col in COARSE else code


def tenths(values: DataFrame) -> DataFrame:
    """The tenth (0 to 9) of each number within its predictor, by the share of its values that are smaller.

    ``values`` has one row per ``predictor`` and ``number`` with its count ``n``. Numbers are ranked in buckets between
    approximate percentiles, whose sizes are then added up, so no task ranks a whole predictor; the ranks are exact.
    """
    edges = values.groupBy("predictor").agg(F.percentile_approx("number", F.array(*[F.lit(i / 100) for i in range(1, 100)])).alias("edges"))
    placed = values.join(F.broadcast(edges), "predictor").withColumn("bucket", F.size(F.filter("edges", lambda x: x < F.col("number")))).drop("edges")
    buckets = placed.groupBy("predictor", "bucket").agg(F.sum("n").alias("size"))
    whole = Window.partitionBy("predictor")
    before = F.sum("size").over(whole.orderBy("bucket")) - F.col("size")
    buckets = buckets.select("predictor", "bucket", before.alias("before"), F.sum("size").over(whole).alias("total"))
    own = F.sum("n").over(Window.partitionBy("predictor", "bucket").orderBy("number")) - F.col("n")
    ranked = placed.withColumn("own", own).join(F.broadcast(buckets), ["predictor", "bucket"])
    return ranked.select("predictor", "number", F.floor(10 * (F.col("before") + F.col("own")) / F.col("total")).cast("string").alias("attribute"))


def characteristic_analysis(sample: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """Goods, bads and weight of evidence of every predictor's attributes, with the predictor's information value.

    ``sample`` has ``bad`` (true or false) and the predictors. Attributes are codes, or tenths of numbers, or MISSING.
    """
    entries = [F.struct(F.lit(c).alias("predictor"), text_attributes(c).alias("text"), F.lit(None).cast("double").alias("number")) for c in texts]
    entries += [F.struct(F.lit(c).alias("predictor"), F.lit(None).cast("string").alias("text"), F.col(c).cast("double").alias("number")) for c in numbers]
    sample = materialised(sample.select("bad", *texts, *numbers))
    rows = sample.select("bad", F.inline(F.array(*entries))).groupBy("predictor", "text", "number").agg(
        F.count_if(~F.col("bad")).alias("goods"), F.count_if("bad").alias("bads"))
    placed = tenths(rows.where("number is not null").select("predictor", "number", (F.col("goods") + F.col("bads")).alias("n")))
    rows = rows.join(placed, ["predictor", "number"], "left").withColumn("attribute", F.coalesce("text", "attribute", F.lit("MISSING")))
    rows = rows.groupBy("predictor", "attribute").agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    whole = Window.partitionBy("predictor")  # a predictor has few attributes
    good, bad = (F.try_divide(F.col(c), F.sum(c).over(whole)) for c in ("goods", "bads"))
    rows = rows.withColumns({"_good": good, "_bad": bad}).withColumn("woe", F.when((F.col("goods") > 0) & (F.col("bads") > 0), F.ln(F.col("_good") / F.col("_bad"))))
    value = F.sum(F.coalesce((F.col("_good") - F.col("_bad")) * F.col("woe"), F.lit(0.0))).over(whole)
    return rows.select("predictor", "attribute", "goods", "bads", "woe", value.alias("information_value"))
