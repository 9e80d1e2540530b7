"""The four stress tests of a month side by side, from marts that are stored by run and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.plans import reverse, stress
from creditlens.plans.book import scopes
from creditlens.sources import landing
from creditlens.sources.tables import DEFAULT_MONTH

#: The regular and capital-adequacy stress, the reverse stress and the recovery plan, with the job that builds each mart.
RUNS = {"ST": stress.stress_mart, "ICAAP": stress.stress_mart, "RST": reverse.reverse_mart, "RP": reverse.reverse_mart}

TOTALS = {"actual_rwa": "rwa_actual", "crm": "crm", "ead": "ead", "ia": "ia", "ead_npl": "ead_npl"}


def store_mart(spark: SparkSession, base_dir: str, run: str, month=DEFAULT_MONTH, book: DataFrame | None = None) -> DataFrame:
    """Build one run's mart for the month and store it; other runs and months stay as they are. Returns the stored rows."""
    return landing.write_month(spark, base_dir, f"stress_mart/run={run}", RUNS[run](spark, base_dir, month, run, book=book), month, replace=True)


def run_totals(mart: DataFrame) -> DataFrame:
    """Totals of a mart by scope and scenario, and what the stress does to the risk-weighted amount."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    found = mart.select("*", F.explode(scopes()).alias("scope")).groupBy("run", "scope", "scenario").agg(
        *[total(c).alias(name) for name, c in TOTALS.items()], (total("rwa") + total("rwa_npl")).alias("rwa_total"))
    return found.withColumn("rwa_ratio", F.try_divide("rwa_total", "actual_rwa"))


def compare_stress_runs(spark: SparkSession, base_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Run all four stress tests on one book, store their marts, and compare the stored totals by scenario."""
    book = stress.segmented_book(spark, base_dir, month)
    return reduce(DataFrame.unionByName, [run_totals(store_mart(spark, base_dir, run, month, book)) for run in RUNS])
