"""Landing, backfill, export and validation jobs over the exposure extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import clean_code, upper_code
from creditlens.sources import landing
from creditlens.sources.extracts import read_extract
from creditlens.sources.tables import (
    DEFAULT_MONTH, EXPOSURE_SCHEMA, MONTH_ROWS_SQL, drop_redelivered, exposure_months, month_exposures, month_snapshot, read_exposures,
)

# Portfolio codes accepted on an exposure row besides DUMMY and the off-balance/derivative B codes.
VALID_PORTS = [
    "Ia", "Ib", "Ic", "II4", "II5", "III", "IV", "V", "VI", "VII", "VII15a", "VII15b", "VII16", "VIII",
    "VIIIa", "VIIIb", "IX", "X19a", "X19b", "X19c", "X19d", "X19e", "XI", "XIII_22a", "20e",
]


def month_snapshot_rows(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """The extract rows of one reporting month, as delivered (repeats kept)."""
    return month_snapshot(read_exposures(spark, base_dir), month)


def drop_redelivered_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole extract with each delivered row once."""
    return drop_redelivered(read_exposures(spark, base_dir))


def land_exposure_month(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH, replace: bool = False) -> DataFrame:
    """Store one month of the extract as partition report_month=M (rerunnable); return it."""
    return landing.write_month(spark, base_dir, "exposure_month", month_exposures(spark, base_dir, month), month, replace)


def exposure_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every month of the extract that is not stored yet, each in a commit of its own, and return all months.

    Only the list of months comes to the driver. A stop loses at most the month that was being written; the next run goes on
    from there.
    """
    path = f"{landing.output_root(spark, base_dir)}/exposure_month"
    months = exposure_months(spark, base_dir)
    for month in months:
        land_exposure_month(spark, base_dir, month)
    held = landing.stored_months(spark, path)
    return landing.read_months(spark, {x.isoformat(): held[x.isoformat()] for x in months}, EXPOSURE_SCHEMA)


def export_fact_csv(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Write the month's exposure rows as a headed CSV folder (month M only) and read it back."""
    return landing.write_csv(spark, base_dir, "fact_csv", month_exposures(spark, base_dir, month), month)


def reload_fact_export(spark: SparkSession, base_dir: str, path: str, month=DEFAULT_MONTH) -> DataFrame:
    """Read an exported month back from the text files in ``path``; lines that don't fit are stored apart, with their reason."""
    rows, bad = read_extract(spark, path, EXPOSURE_SCHEMA)
    landing.write_month(spark, base_dir, "fact_csv_rejects", bad, month, replace=True)
    return rows


def quarantine_reason():
    ent = upper_code("entity")
    port = clean_code("port_cd")
    valid_port = (port == "DUMMY") | port.startswith("B") | port.isin(VALID_PORTS)
    return (
        F.when(~F.coalesce(ent.isin("KW", "VC", "CF", "SZ"), F.lit(False)), "NO_ENTITY")
        .when(port.isNull() | (port == ""), "NO_PORT")
        .when(~valid_port, "BAD_PORT")
        .when(F.col("appl_crm_amt_hke").isNull(), "NO_AMOUNT")
        .when(F.col("appl_crm_amt_hke") < 0, "NEG_AMOUNT")
    )


def quarantine_exposure_rows(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Validate the month's rows; store clean and quarantined rows side by side; return the quarantine."""
    checked = month_exposures(spark, base_dir, month).withColumn("reason", quarantine_reason())
    landing.write_month(spark, base_dir, "exposure_clean", checked.filter(F.col("reason").isNull()).drop("reason"), month, replace=True)
    bad = landing.write_month(spark, base_dir, "exposure_quarantine", checked.filter(F.col("reason").isNotNull()), month, replace=True)
    return bad.select("extract_row_id", "reason", "entity", "port_cd", "appl_crm_amt_hke")


QUARANTINE_SQL = MONTH_ROWS_SQL + """, r AS (SELECT extract_row_id, CASE
    WHEN entity IS NULL OR upper(trim(entity)) NOT IN ('KW', 'VC', 'CF', 'SZ') THEN 'NO_ENTITY'
    WHEN port_cd IS NULL OR trim(port_cd) = '' THEN 'NO_PORT'
    WHEN trim(port_cd) NOT LIKE 'B%' AND trim(port_cd) NOT IN ('DUMMY', 'Ia', 'Ib', 'Ic', 'II4', 'II5', 'III', 'IV', 'V', 'VI', 'VII', 'VII15a',
         'VII15b', 'VII16', 'VIII', 'VIIIa', 'VIIIb', 'IX', 'X19a', 'X19b', 'X19c', 'X19d', 'X19e', 'XI', 'XIII_22a', '20e') THEN 'BAD_PORT'
    WHEN appl_crm_amt_hke IS NULL THEN 'NO_AMOUNT' WHEN appl_crm_amt_hke < 0 THEN 'NEG_AMOUNT' END AS reason, entity, port_cd, appl_crm_amt_hke FROM e)
SELECT * FROM r WHERE reason IS NOT NULL"""
