"""The capital book: every exposure of a month, from the extract and from sheets, with class, unit and reporting scopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, month_end
from creditlens.operators import capital as cap
from creditlens.operators import corrections as cor
from creditlens.operators import stress as st
from creditlens.operators.tables import crosstab
from creditlens.sources import landing, sheets
from creditlens.sources.parameters import effective_parameters
from creditlens.sources.tables import DEFAULT_MONTH, MONTH_ROWS_SQL, exposure_months, month_details, month_exposures, read_table

#: Key of a row: the extract's row id, or the place in a sheet.
BOOK_KEY = ["source", "extract_row_id", "upload_id", "line_no", "part"]
#: Classes of the loans that are stressed by business unit.
LOAN_CLASSES = ["06", "07", "09", "11"]


def subsidiary_corrections(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The corrected rows of the finance and mainland subsidiaries, with their own corrections on top."""
    rows = cap.correct_subsidiaries(cap.reclassify(month_exposures(spark, base_dir, month)))
    return rows.where(F.upper(F.trim("entity")).isin("CF", "SZ")).select(
        "extract_row_id", "port_cd", "orig_port_cd", "appl_risk_weight", "orig_risk_weight", "short_term", "rwa", "flag_adj", "deleted")


def reporting_scope(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Deletion and elimination flags of each exposure, and whether it counts in the consolidated and the solo report."""
    rows = cap.correct_subsidiaries(cap.reclassify(month_exposures(spark, base_dir, month)))
    return cap.reporting_scope(rows, read_table(spark, base_dir, "group_companies")).select(
        "extract_row_id", "deleted", "elim_combined", "elim_consolidated", "in_consolidated", "in_solo")


def sheet_exposure_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class, unit and scopes of each exposure typed from a sheet."""
    rows = sheets.manual_exposures(read_table(spark, base_dir, "sheet_rows"))
    branch, weight = F.col("source") == "BRANCH", F.col("risk_weight")
    unmapped = F.when(~branch, "11").when(weight.isNull() | (weight < 100), "09").when(weight == 100, "06").otherwise("99")
    rows = rows.withColumn("cls", F.coalesce(cap.class_of_port(F.col("port_cd")), unmapped))
    solo = branch | ((F.col("source") == "LEDGER") & F.col("part").startswith("KW")) | ((F.col("source") == "DERIVATIVE") & (F.col("part") == "COMBINED"))
    return rows.select(
        "source", "upload_id", "line_no", "part", "port_cd", "risk_weight", "short_term", "ccf_factor", "crm", "rwa", "cls",
        F.when(F.col("cls") == "14", "CTU").when(branch, "IBG-SGP").otherwise("CONSOL ADJ").alias("unit"),
        (~(branch & F.col("related_party"))).alias("in_consolidated"), F.coalesce(solo, F.lit(False)).alias("in_solo"))


def manual_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule table of manual corrections, as people entered it."""
    return read_table(spark, base_dir, "supplements").where("correction is not null").select("entry_id", "correction.*")


def corrected_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The month's exposures after manual and standing corrections, with audit codes and before-values; stored for the month.

    Manual rules of the first stage see the extract's own values, those of the last stage what the standing rules left.
    """
    rules = cor.rules_in_force(manual_corrections(spark, base_dir), month_end(month))
    e = cor.apply_corrections(cor.start_corrections(month_exposures(spark, base_dir, month)), rules, cor.EXTRACT)
    e = cor.apply_corrections(cap.reclassify(e), rules, cor.FINAL)
    e = e.select("extract_row_id", "entry_id", "port_cd", F.col("appl_risk_weight").alias("risk_weight"), F.col("appl_crm_amt_hke").alias("crm"), "rwa",
                 "adj_no", *cor.BEFORE)
    return landing.write_month(spark, base_dir, "corrected_exposures", e, month, replace=True).drop("report_month")


def capital_book(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, corrections: DataFrame | None = None) -> DataFrame:
    """All exposures of the month.

    Capital details are attached by the stored ports, then ports and weights are corrected, then classes, units and scopes
    derived; sheet exposures join as full members. ``risk_weighted_amt_hke`` holds the corrected amount and ``ccf`` the
    percentage that applies to off-balance ports.

    ``corrections`` is a rule table such as ``manual_corrections``. Its rules apply before and after the standing ones; the
    book then also has their audit codes (``adj_no``), the added rows (``entry_id``) and the values before.

    Without a month, the book holds all months of the extract (``report_month``). Sheets carry no month and count in each.
    """
    e = cap.attach_capital_attributes(month_exposures(spark, base_dir, month), month_details(spark, base_dir, month))
    if corrections is not None:
        rules = cor.rules_in_force(corrections, month_end(month))
        e = cor.apply_corrections(cor.start_corrections(e), rules, cor.EXTRACT)
    e = cap.correct_subsidiaries(cap.reclassify(e))
    if corrections is not None:
        e = cor.apply_corrections(e, rules, cor.FINAL)
    e = cap.reporting_scope(e, read_table(spark, base_dir, "group_companies"))
    e = cap.business_unit(cap.asset_class(e), read_table(spark, base_dir, "real_estate_facilities"))
    e = e.withColumns({"cls": cap.effective_class(), "source": F.lit("EXTRACT"), "risk_weighted_amt_hke": F.col("rwa"), "acct_key": acct_key("acct_id")})
    typed = sheet_exposure_attributes(spark, base_dir).withColumn("bu_group", cap.unit_group("unit")).withColumnsRenamed(
        {"unit": "ind_bus_unit", "risk_weight": "appl_risk_weight", "crm": "appl_crm_amt_hke", "rwa": "risk_weighted_amt_hke"})
    typed = typed.withColumns({"ccf": F.col("ccf_factor") * 100, "deleted": F.lit(False)}).drop("ccf_factor")
    if month is None:
        typed = typed.withColumn("report_month", F.explode(F.array(*map(F.lit, exposure_months(spark, base_dir)))))
    return e.drop("rwa").unionByName(typed, allowMissingColumns=True)


def scopes():
    """Names of the reports in which a row counts."""
    return F.filter(F.array(F.when(F.col("in_consolidated"), "CONSOLIDATED"), F.when(F.col("in_solo"), "SOLO")), lambda x: x.isNotNull())


def capital_by_unit(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Exposure and risk-weighted amount by scope, asset class and unit group."""
    book = capital_book(spark, base_dir, month).select(F.explode(scopes()).alias("scope"), "cls", "bu_group", "appl_crm_amt_hke", "risk_weighted_amt_hke")
    return book.groupBy("scope", "cls", "bu_group").agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("appl_crm_amt_hke"), F.lit(0.0)).alias("crm"),
        F.coalesce(F.sum("risk_weighted_amt_hke"), F.lit(0.0)).alias("rwa"))


def capital_matrix(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, measure: str = "rwa") -> DataFrame:
    """A measure of the capital report with asset classes down and unit groups across, consolidated and solo, with totals."""
    classes = [*sorted(cap.ASSET_CLASS_OF_PORT), "99"]
    units = {x: x.lower().replace("-", "_") for x in [*dict.fromkeys(cap.BU_GROUP.values()), "OTHER"]}
    found = crosstab(capital_by_unit(spark, base_dir, month), ("scope", ["CONSOLIDATED", "SOLO"]), ("cls", classes), ("bu_group", units), measure)
    return found.select("scope", "cls", "wbg", "wbg_ref", "ibg", "ibg_sgp", "cbic", "pbg", "pbg_bb", "ctu", "other", "total")


def large_exposures(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, k: int = 20) -> DataFrame:
    """The ``k`` largest groups of connected customers by consolidated exposure, with their share of the book."""
    rows = cap.reclassify(month_exposures(spark, base_dir, month)).withColumn("weighted", F.col("rwa"))
    rows = cap.reporting_scope(cap.correct_subsidiaries(rows), read_table(spark, base_dir, "group_companies"))
    return cap.large_exposures(rows.filter("in_consolidated"), k)


def stress_loan_book(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, run: str = "ST") -> DataFrame:
    """Other loans of the whole book under the parameters of their unit group, per scenario."""
    loans = capital_book(spark, base_dir, month).where(F.col("cls").isin(*LOAN_CLASSES))
    effective = effective_parameters(read_table(spark, base_dir, "scenario_parameters"), run, month_end(month))
    return st.stress_loan_book(loans, effective, [*BOOK_KEY, "bu_group"]).select(
        *BOOK_KEY, "scenario", "bu_group", "crm", "ead", "rwa", "crm_npl", "rwa_npl", "ia", "ead_npl")


REPORTING_SCOPE_SQL = MONTH_ROWS_SQL + """, c AS (SELECT extract_row_id, upper(trim(entity)) AS entity, lower(cust_name) AS name,
    CASE WHEN upper(trim(entity)) NOT IN ('KW', 'VC') THEN trim(port_cd)
         WHEN trim(appl_cd) = 'OL' AND trim(orig_port_cd) = 'DUMMY' THEN 'VI'
         WHEN trim(appl_cd) = 'CC' AND trim(port_cd) = 'DUMMY' THEN 'VIIIa' ELSE trim(port_cd) END AS port FROM e),
g AS (SELECT upper(trim(entity)) AS entity, lower(trim(name_part)) AS part, upper(trim(level)) AS level FROM group_companies WHERE trim(name_part) <> ''),
f AS (SELECT extract_row_id, entity, coalesce(entity = 'SZ' AND port IN ('B10','B11','B12','B13','B14','B15','B16','B17'), false) AS d,
    coalesce(port = 'VI', false) AND EXISTS (SELECT 1 FROM g WHERE g.entity = c.entity AND level = 'COMBINED' AND contains(name, part)) AS m,
    coalesce(port LIKE 'IV%', false) AND EXISTS (SELECT 1 FROM g WHERE g.entity = c.entity AND level = 'CONSOLIDATED' AND contains(name, part)) AS o FROM c)
SELECT extract_row_id, d, m, o, NOT (d OR m OR o), NOT (d OR m) AND entity IN ('KW', 'VC') FROM f"""


LARGE_EXPOSURES_SQL = REPORTING_SCOPE_SQL.rpartition("SELECT extract_row_id, d, m, o")[0] + """,
r AS (SELECT e.*, coalesce(nullif(upper(trim(group_name)), ''), trim(cust_sec_id)) AS name, CASE WHEN trim(group_name) <> '' THEN 'GROUP' ELSE 'CUSTOMER' END AS kind
      FROM e JOIN f USING (extract_row_id) WHERE NOT (d OR m OR o)),
t AS (SELECT kind, name, count(DISTINCT trim(cust_sec_id)) AS customers, coalesce(sum(appl_crm_amt_hke), 0) AS crm FROM r GROUP BY kind, name)
SELECT row_number() OVER (ORDER BY crm DESC, kind, name) AS rank, kind, name, customers, crm, crm / (SELECT sum(crm) FROM t) AS share FROM t ORDER BY rank LIMIT 20"""
