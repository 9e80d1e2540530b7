"""Current affordability of a loan: several sources laid over each other, column by column."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, app_key, upper_code
from creditlens.operators.tables import pick_first

FIGURES = ["dsr", "tenor", "income", "bureau_score"]


def latest_updates(updates: DataFrame, day: _dt.date) -> DataFrame:
    """The latest update of each account and source entered by ``day``, one row per account with a struct for each source.

    Of several updates on one day, the highest ``entry_id`` counts. Its nulls stay: an older update never fills them.
    """
    known = updates.where(F.col("entered_on") <= F.lit(day)).select(acct_key("acct_id").alias("acct"), upper_code("source").alias("source"), F.struct(
        "entered_on", "entry_id", *FIGURES).alias("update")).where("acct is not null")
    latest = lambda source: F.max(F.when(F.col("source") == source, F.col("update"))).alias(source.lower())
    return known.groupBy("acct").agg(latest("CREDIT_LINE"), latest("MANUAL"))


def overlaid(figure: str, layers: Sequence[tuple[str, Column, bool]]) -> Column:
    """Value and source of a figure after all layers: each has a name, a struct and whether its nulls replace what was there."""
    held = F.struct(F.lit(None).alias("value"), F.lit(None).cast("string").alias("source"))
    for name, layer, whole in layers:
        new = F.struct(layer[figure].alias("value"), F.when(layer[figure].isNotNull(), F.lit(name)).alias("source"))
        held = F.when(layer.isNotNull() if whole else layer[figure].isNotNull(), new).otherwise(held)
    return held


def current_affordability(loans: DataFrame, applied: DataFrame, predictors: DataFrame, updates: DataFrame, day: _dt.date) -> DataFrame:
    """Debt-service ratio, tenor, income and bureau score of each loan of ``applied`` as of ``day``, with the ratio's source.

    The application's figures come first. The latest credit-line application replaces all of them, nulls included; the latest
    manual override replaces those for which it has a value.
    """
    tenors = pick_first(predictors.withColumn("app", app_key("napsref")), ["app"], [-F.col("entry_id")], ["tenor"])
    rows = applied.withColumn("app", app_key("napsref")).join(tenors, "app", "left")
    rows = rows.withColumn("applied", F.struct(*FIGURES)).select("loan_row_id", "applied")
    accounts = loans.select("loan_row_id", acct_key("acct_id").alias("acct"))
    rows = rows.join(accounts, "loan_row_id").join(latest_updates(updates, day), "acct", "left")
    layers = [("APPLICATION", F.col("applied"), True), ("CREDIT_LINE", F.col("credit_line"), True), ("MANUAL", F.col("manual"), False)]
    found = rows.withColumns({x: overlaid(x, layers) for x in FIGURES})
    return found.select("loan_row_id", *[F.col(x)["value"].alias(x) for x in FIGURES], F.col("dsr")["source"].alias("dsr_source"))
