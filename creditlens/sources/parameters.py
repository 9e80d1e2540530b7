"""Stress parameters typed from the parameter sheet.

The sheet is small and fixed in size (a few hundred lines), so the
effective parameters are always broadcast to the exposure rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import upper_code
from creditlens.operators.tables import desc_first, pick_first
from creditlens.sources.tables import by_month

SCENARIOS = {0: "base", 1: "mild", 2: "medium", 3: "severe"}


def clean_scenario_parameters(params: DataFrame) -> DataFrame:
    """Typed parameter rows: blank and note rows dropped, keys trimmed and upper-cased.

    The growth type is accepted in both spellings used by the sheets.
    """
    seg, typ = upper_code("segment"), upper_code("type")
    values = ["base", "mild", "medium", "severe"]
    any_value = F.col("base").isNotNull() | F.col("mild").isNotNull() | F.col("medium").isNotNull() | F.col("severe").isNotNull()
    return params.filter((seg != "") & (typ != "") & any_value).select(
        "line_no", upper_code("run").alias("run"), seg.alias("segment"),
        F.when(typ == "LOAN_GOWTH", F.lit("LOAN_GROWTH")).otherwise(typ).alias("type"),
        "effective_from", "effective_to", *values,
    )


def effective_parameters(params: DataFrame, run: str = "ST", as_of: _dt.date | DataFrame = _dt.date(2014, 12, 31)) -> DataFrame:
    """Parameters in force for a run at a date, long form: one row per (segment, type, scenario).

    A window is in force when ``from`` is null or on/before the date and
    ``to`` is on/after it (a null end never matches); the sheet's last line
    wins for a restated key.

    ``as_of`` may be a table of dates (``report_month``). Each date then gets its own parameters, under that column.
    """
    clean, by = clean_scenario_parameters(params).filter(F.col("run") == run.upper()), []
    day = F.lit(as_of) if isinstance(as_of, _dt.date) else F.col("report_month")
    within = (F.col("effective_from").isNull() | (F.col("effective_from") <= day)) & F.coalesce(F.col("effective_to") >= day, F.lit(False))
    if isinstance(as_of, _dt.date):
        clean = clean.filter(within)
    else:
        clean, by = as_of.join(F.broadcast(clean), within), ["report_month"]
    latest = pick_first(clean, [*by, "segment", "type"], [desc_first("line_no")], ["line_no", "run", *SCENARIOS.values()])
    stack = F.array(*[F.struct(F.lit(s).alias("scenario"), F.col(n).alias("value")) for s, n in SCENARIOS.items()])
    return latest.select(*by, "run", "segment", "type", "line_no", F.inline(stack)).select(
        *by, "run", "segment", "type", "scenario", "value", "line_no"
    )


def parameter_row(effective: DataFrame, wanted: dict[str, tuple[str, str]], base_only: set[str] = frozenset(),
                  severe_only: set[str] = frozenset()) -> DataFrame:
    """One row per scenario (and month) with the named parameters as columns, for ``with_parameters``.

    ``wanted`` maps an output column to (segment, type).  Columns named in
    ``base_only`` take the base value in every scenario, ``severe_only`` the
    severe value.
    """
    by = by_month(effective)
    whole = Window.partitionBy(*by)
    eff = effective.select(*by, "segment", "type", "scenario", "value")
    aggs = []
    for name, (seg, typ) in wanted.items():
        hit = (F.col("segment") == seg) & (F.col("type") == typ)
        if name in base_only or name in severe_only:
            fixed = 0 if name in base_only else 3
            eff = eff.withColumn(name, F.max(F.when(hit & (F.col("scenario") == fixed), F.col("value"))).over(whole))
            aggs.append(F.max(name).alias(name))
        else:
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(name))
    return F.broadcast(eff.groupBy(*by, "scenario").agg(*aggs))


def with_parameters(rows: DataFrame, parameters: DataFrame, *keys: str) -> DataFrame:
    """Rows with the parameters of their scenario, month (if there are several) and ``keys``; a missing one is null."""
    return rows.join(parameters, [*keys, *by_month(parameters), "scenario"], "left")


def segment_parameters(effective: DataFrame, types: dict[str, str], base_only: set[str] = frozenset()) -> DataFrame:
    """One row per (segment, scenario), and month, with the named parameter types as columns."""
    aggs, by = [], by_month(effective)
    for name, typ in types.items():
        hit = F.col("type") == typ
        aggs.append(F.max(F.when(hit, F.col("value"))).alias(name))
    per = effective.groupBy(*by, "segment", "scenario").agg(*aggs)
    if base_only:
        base = per.filter(F.col("scenario") == 0).select(*by, "segment", *[F.col(c).alias(f"_b_{c}") for c in base_only])
        per = per.join(base, [*by, "segment"], "left")
        for c in base_only:
            per = per.withColumn(c, F.col(f"_b_{c}")).drop(f"_b_{c}")
    return F.broadcast(per)
