"""Manual corrections of exposures, held as rows of a rule table.

A rule has an audit code (``adj_no``), a ``stage`` of the build at which it applies, a window of dates in which it is in
force, conditions on entity, system, portfolio and account (blank: any), and new values. Mode ``U`` updates the rows that
meet its conditions, mode ``I`` adds a row made of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.columns import acct_key, blank_null, clean_code, upper_code

#: Stages of the build: on the extract's own values, and after the standing reclassification rules.
EXTRACT, FINAL = "EXTRACT", "FINAL"

RULE_FIELDS = ["adj_no", "entry_id", "entity", "appl_cd", "port_cd", "acct", "new_port_cd", "new_risk_weight", "new_crm_amt_hke"]

#: Columns that corrections change, and the names that keep their first values.
BEFORE = {
    "port_cd_before": "port_cd", "risk_weight_before": "appl_risk_weight", "crm_before": "appl_crm_amt_hke", "rwa_before": "risk_weighted_amt_hke",
}


def rules_in_force(rules: DataFrame, day: _dt.date) -> DataFrame:
    """The typed rules in force on ``day``: begun by then (or without a beginning), and with an end on or after it."""
    begun = F.col("effective_from").isNull() | (F.col("effective_from") <= F.lit(day))
    return rules.where(begun & (F.col("effective_to") >= F.lit(day))).select(
        upper_code("stage").alias("stage"), upper_code("mode").alias("mode"), "adj_no", "entry_id", F.upper(blank_null("entity")).alias("entity"),
        F.upper(blank_null("appl_cd")).alias("appl_cd"), blank_null("port_cd").alias("port_cd"), acct_key("acct_id").alias("acct"),
        blank_null("new_port_cd").alias("new_port_cd"), "new_risk_weight", "new_crm_amt_hke")


def start_corrections(exposures: DataFrame) -> DataFrame:
    """Exposures with their values before any correction, and empty audit columns."""
    first = {name: clean_code(c) if c == "port_cd" else F.col(c) for name, c in BEFORE.items()}
    return exposures.withColumns({**first, "entry_id": F.lit(None).cast("long"), "adj_no": F.lit(None).cast("int")})


def _added_rows(exposures: DataFrame, inserts: DataFrame) -> DataFrame:
    """The rows that rules of mode ``I`` add, with the columns of ``exposures``; flags are false, unknown values null."""
    amount, weight = F.col("new_crm_amt_hke"), F.col("new_risk_weight")
    # Added rows have no conversion factor, so off balance they have no weighted amount.
    weighted = F.when(~F.coalesce(F.col("port_cd").startswith("B"), F.lit(False)), amount * weight / 100.0)
    values = {
        "entry_id": F.col("entry_id"), "adj_no": F.col("adj_no"), "entity": F.col("entity"), "appl_cd": F.col("appl_cd"), "acct_id": F.col("acct"),
        "port_cd": F.col("port_cd"), "orig_port_cd": F.col("port_cd"), "appl_crm_amt_hke": amount, "appl_risk_weight": weight,
        "orig_risk_weight": weight, "risk_weighted_amt_hke": weighted, "rwa": weighted,
    }
    default = lambda kind: F.lit(False if kind == T.BooleanType() else None)
    return inserts.where("new_crm_amt_hke is not null").select(
        *[values.get(f.name, default(f.dataType)).cast(f.dataType).alias(f.name) for f in exposures.schema.fields],
        F.struct("adj_no", "entry_id").alias("_after"))


def _corrected(row: dict[str, str], rules: Column) -> Column:
    """The corrected values of a row: its rules, in order, each applied to what the rules before it left."""

    def step(held: Column, rule: Column) -> Column:
        port = F.coalesce(rule["new_port_cd"], held["port_cd"])
        weight, amount = F.coalesce(rule["new_risk_weight"], held["weight"]), F.coalesce(rule["new_crm_amt_hke"], held["amount"])
        factor = F.when(F.coalesce(port.startswith("B"), F.lit(False)), F.col("ccf") / 100.0).otherwise(1.0)
        priced = rule["new_risk_weight"].isNotNull() | rule["new_crm_amt_hke"].isNotNull()
        new = F.struct(port.alias("port_cd"), weight.alias("weight"), amount.alias("amount"),
                       F.when(priced, amount * weight / 100.0 * factor).otherwise(held["weighted"]).alias("weighted"), rule["adj_no"].alias("adj_no"))
        return F.when(rule["port_cd"].isNull() | F.coalesce(rule["port_cd"] == F.trim(held["port_cd"]), F.lit(False)), new).otherwise(held)

    return F.aggregate(rules, F.struct(*[F.col(c).alias(x) for x, c in row.items()]), step)


def apply_corrections(exposures: DataFrame, rules: DataFrame, stage: str) -> DataFrame:
    """Exposures (``start_corrections``) after the rules of one stage (``rules_in_force``), added rows included.

    Rules apply by ``adj_no``, then ``entry_id``. A row added by a rule is treated like any other by the rules after it.
    ``adj_no`` keeps the last rule that changed or added a row. A new weight or amount gives a new risk-weighted amount,
    off balance at the conversion factor. A rule without new values still leaves its audit code.

    Rules for one account are joined by account. The others are few, as people write them for whole portfolios, and reach
    every row as one list. Each row then folds over the rules that fit it, so the plan doesn't grow with the rule table.
    """
    rules = rules.where(F.col("stage") == stage)
    listed = F.sort_array(F.collect_list(F.struct(*RULE_FIELDS)))
    updates = rules.where("mode = 'U'")
    own = updates.where("acct is not null").groupBy(F.col("acct").alias("_acct")).agg(listed.alias("_own"))
    common = updates.where("acct is null").agg(listed)
    entity, system = upper_code("entity"), upper_code("appl_cd")

    def fits(rule: Column) -> Column:
        later = F.coalesce(F.struct(rule["adj_no"], rule["entry_id"]) > F.col("_after"), F.lit(True))
        same = lambda condition, value: condition.isNull() | F.coalesce(condition == value, F.lit(False))
        return same(rule["entity"], entity) & same(rule["appl_cd"], system) & later

    rows = exposures.unionByName(_added_rows(exposures, rules.where("mode = 'I'")), allowMissingColumns=True)
    rows = rows.withColumn("_key", acct_key("acct_id")).join(own, F.col("_key") == F.col("_acct"), "left").withColumn("_common", common.scalar())
    found = F.concat(F.filter("_common", fits), F.coalesce(F.filter("_own", fits), F.slice("_common", 1, 0)))
    weighted = "rwa" if "rwa" in exposures.columns else "risk_weighted_amt_hke"
    row = {"port_cd": "port_cd", "weight": "appl_risk_weight", "amount": "appl_crm_amt_hke", "weighted": weighted, "adj_no": "adj_no"}
    rows = rows.withColumn("_new", _corrected(row, F.sort_array(found)))
    return rows.withColumns({c: F.col(f"_new.{x}") for x, c in row.items()}).select(*exposures.columns)
