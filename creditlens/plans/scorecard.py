"""Application scorecard jobs over card applications and monthly performance snapshots."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import app_key
from creditlens.operators import scorecard as sc
from creditlens.operators.tables import pick_first
from creditlens.sources.tables import read_table

SAMPLE_START = _dt.date(2008, 12, 31)
SAMPLE_END = _dt.date(2012, 1, 1)


def _apps(spark, base_dir):
    return read_table(spark, base_dir, "card_applications")


def _mapping(spark, base_dir):
    """The code list of both application systems."""
    return read_table(spark, base_dir, "supplements").where("code_mapping is not null").select("entry_id", "code_mapping.*")


def _flags(spark, base_dir):
    return sc.performance_flags(read_table(spark, base_dir, "card_performance"))


def _panel(spark, base_dir):
    return sc.performance_panel(_flags(spark, base_dir))


# DuckDB statement of decline_reason_list.
DECLINE_REASON_LIST_SQL = """
SELECT napsref, array_to_string(list_sort(r), ' ') AS reasons, CAST(len(r) AS INTEGER) AS reason_count
FROM (SELECT napsref, list_filter(list_transform(decline_reasons, lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS r
      FROM card_applications)
WHERE len(r) > 0
"""

def decline_reason_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted decline reasons per application."""
    return sc.decline_reason_list(_apps(spark, base_dir))


def harmonise_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications of both systems in one code set."""
    return sc.harmonise_applications(_apps(spark, base_dir), _mapping(spark, base_dir))


def application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, revolving payment, debt, DTI and adjusted decision per application."""
    return sc.application_features(_apps(spark, base_dir)).select("napsref", "age", "revolving", "debt", "dti", "decision")


def application_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-match policy exclusion code per application."""
    f = sc.application_exclusions(sc.application_features(_apps(spark, base_dir)))
    return f.select("napsref", "decision", "age", "exclusion")


def performance_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad, indeterminate and excluded codes of every monthly snapshot."""
    return _flags(spark, base_dir).select("app", "ncard", "rpt_mth", "bad", "ind", "excl")


def performance_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot per application and month with month on book."""
    return _panel(spark, base_dir).select(
        "app", "month", "mob", "src", "ncard", "kdaydelq", "kcycdue", "acurbal", "bad", "ind", "excl")


def performance_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application-months delivered more than once."""
    return sc.performance_duplicates(_flags(spark, base_dir))


def performance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-application history span, worst delinquency and sources."""
    return sc.performance_summary(_panel(spark, base_dir))


def performance_history_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-application monthly history as position-indexed lists."""
    return sc.performance_history_wide(_panel(spark, base_dir))


def application_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications joined to first bad, first indeterminate and second 60-day months."""
    return sc.application_outcomes(_apps(spark, base_dir), _panel(spark, base_dir))


def bad_reason_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of outcome reason codes over the panel."""
    return sc.bad_reason_frequency(_panel(spark, base_dir)).select("outcome", "row_count", "pct", "cum_pct")


def development_sample(spark: SparkSession, base_dir: str, start=SAMPLE_START, end=SAMPLE_END,
                       window: int = 12) -> DataFrame:
    """Personal-loan development sample with twelve-month labels and sample exclusions."""
    apps = _apps(spark, base_dir)
    feats = sc.application_exclusions(sc.application_features(apps))
    outcomes = sc.application_outcomes(apps, _panel(spark, base_dir))
    s = sc.development_sample(feats, outcomes, start, end, window)
    return s.select("app", "napsref", "ccardtyp", "dapp_rec", "decision", "exclusion", "first_bad", "first_ind",
                    "ind_bad", "ind_indeterminate", "sample_exclusion")


def model_matrix(spark: SparkSession, base_dir: str, start=SAMPLE_START, end=SAMPLE_END) -> DataFrame:
    """Model input: renamed predictors and debt ratios of accepted sample applications."""
    apps = _apps(spark, base_dir)
    raw = ("cresult", "decline_reasons", "nstaff", "fvip", "cfraud", "cbankrupt", "cincproof")
    feats = sc.application_exclusions(sc.application_features(sc.harmonise_applications(apps, _mapping(spark, base_dir), raw).drop("decision", "app")))
    outcomes = sc.application_outcomes(apps, _panel(spark, base_dir))
    return sc.model_matrix(sc.development_sample(feats, outcomes, start, end))


def build_scorecard_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full scorecard build: harmonised applications through the model input."""
    return model_matrix(spark, base_dir)


def characteristic_analysis(spark: SparkSession, base_dir: str, start=_dt.date(2005, 9, 1), end=_dt.date(2011, 9, 1)) -> DataFrame:
    """How well each predictor separates good from bad personal-loan applications received between the dates.

    Accepted applications without a policy exclusion count. Bad ones went bad within twelve months; indeterminate ones and
    those with an excluded account are left out.
    """
    apps = _apps(spark, base_dir)
    flags = [~F.coalesce(F.upper(F.trim(c)) == "Y", F.lit(False)) for c in ("nstaff", "fvip", "cfraud", "cbankrupt")]
    clean = reduce(lambda a, b: a & b, flags) & ~F.coalesce(F.upper(F.trim("cclass")).isin("S", "V", "P"), F.lit(False))
    sample = sc.application_features(apps).where(
        (F.trim("ccardtyp") == "PIL") & (F.col("dapp_rec") > F.lit(start)) & (F.col("dapp_rec") < F.lit(end)) & F.col("age").between(18, 65)
        & (F.col("decision") == "A") & clean).drop("education", "marital").withColumn("app", app_key("napsref"))
    outcomes = sc.application_outcomes(apps, _panel(spark, base_dir)).where("status = 'BOTH'").withColumn("bad", F.coalesce(F.col("first_bad") <= 12, F.lit(False)))
    outcomes = outcomes.where(F.col("bad") | ~(F.coalesce(F.col("first_ind") <= 12, F.lit(False)) | F.col("ever_excluded"))).select("app", "bad")
    entries = read_table(spark, base_dir, "supplements").where("predictors is not null").select("entry_id", "predictors.*").withColumn("app", app_key("napsref"))
    supplied = [f for f in entries.schema.fields if f.name not in ("entry_id", "napsref", "app")]
    latest = pick_first(entries, ["app"], [-F.col("entry_id")], [f.name for f in supplied])
    codes = sc.harmonise_applications(apps, _mapping(spark, base_dir)).select("napsref", "education", "marital").dropDuplicates(["napsref"])
    rows = sample.join(outcomes, "app").join(codes, "napsref", "left").join(latest, "app", "left")
    texts = ["education", "marital", *[f.name for f in supplied if f.dataType.typeName() == "string"]]
    numbers = ["dti", "debt", "kage", "bureau_score", "apr_inc", "ade_inc", "amthinst", "aother_inc", "acrtlmt", "areqlnamt", "xtotcr1", "xtotused1", "xtotinst1"]
    return sc.characteristic_analysis(rows, texts, numbers + [f.name for f in supplied if f.dataType.typeName() != "string"])


def vintage_bad_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad rate of each quarter's accepted applications by month on book."""
    return sc.vintage_bad_rates(_apps(spark, base_dir), _panel(spark, base_dir))


PERFORMANCE_DUPLICATES_SQL = """
SELECT ltrim(trim(napsref), '0') AS app, strptime(rpt_mth::VARCHAR, '%Y%m')::DATE AS m, count(*), count(DISTINCT ncard)
FROM card_performance WHERE trim(napsref) <> '' GROUP BY ALL HAVING count(*) > 1"""

PERFORMANCE_FLAGS_SQL = """
WITH f AS (SELECT ltrim(trim(napsref), '0') AS app, ncard, rpt_mth, src = 'CRD' AS card, coalesce(cpriblk, '') AS b, kdaydelq, kcycdue, cstatus, ncustalt,
    CASE WHEN kdaydelq >= 90 OR kcycdue >= 5 THEN 100 WHEN b LIKE '%O%' THEN 200 WHEN b LIKE '%Y%' THEN 201 WHEN b LIKE '%U%' AND acurbal > 0 THEN 202
         WHEN b LIKE '%G%' THEN 203 WHEN b LIKE '%B%' THEN 204 END AS bad FROM card_performance WHERE trim(napsref) <> '')
SELECT app, ncard, rpt_mth, bad, CASE WHEN bad IS NOT NULL THEN NULL WHEN card AND b LIKE '%A%' THEN 200 WHEN kdaydelq >= 60 OR kcycdue >= 4 THEN 201
    WHEN card AND b LIKE '%J%' THEN 202 WHEN card AND b LIKE '%Q%' THEN 203 WHEN b LIKE '%X%' THEN 204 END,
    CASE WHEN cstatus LIKE '%4%' THEN 1 WHEN try_cast(ncustalt AS DOUBLE) > 0 THEN 2 WHEN b LIKE '%Z%' THEN 100 WHEN b LIKE '%F%' THEN 101
         WHEN card AND b LIKE '%L%' THEN 103 END FROM f"""
