"""Typed tables from uploaded spreadsheet lines.

Each upload arrives as lines of text cells (``upload_id``, ``sheet``,
``line_no``, ``cells``).  Title lines come before a header line; numbers
carry thousands separators and parentheses; labels may be blank where they
repeat.  Every reader finds its header per upload (a small aggregate joined
back), then types the lines after it with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import acct_key, blank_null, parse_number
from creditlens.operators.tables import asc_first, desc_first, pick_first


def cell(i: int, col: str = "cells") -> Column:
    """Cell ``i`` of a line, counted from 1; null past the end of the line."""
    return F.try_element_at(F.col(col), F.lit(i))


def sheet_body(rows: DataFrame, *first_cells: str) -> DataFrame:
    """Lines after each upload's header line, with the header cells as ``_hcells``.

    The header is the first line (lowest ``line_no``) whose first cell,
    trimmed and case ignored, is one of ``first_cells``.
    """
    rows = rows.dropDuplicates(["upload_id", "line_no"])
    first = F.lower(F.trim(cell(1)))
    headers = pick_first(
        rows.filter(first.isin([x.lower() for x in first_cells])), ["upload_id"], [F.col("line_no")], ["line_no", "cells"]
    ).select("upload_id", F.col("line_no").alias("_hline"), F.col("cells").alias("_hcells"))
    return rows.join(headers, "upload_id").filter(F.col("line_no") > F.col("_hline"))


#: First cells of the header lines of all known sheets, and the columns that hold dates.
HEADERS = ["PortCdRW", "Item", "Counterparty", "LicNo", "Acct_ID"]
DATE_COLUMNS = ["VALUEDATE", "MAT_DATE", "STARTDATE", "ENDDATE", "DUE_DATE"]


def parse_date(c: Column) -> Column:
    """Read sheet text as a date: eight digits are ``yyyymmdd``, fewer are a spreadsheet's day number; else null."""
    text = F.trim(c)
    written = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)).try_cast("date")
    counted = F.date_add(F.lit("1899-12-30").cast("date"), text.try_cast("int"))
    return F.when(text.rlike("^[0-9]{8}$"), written).when(text.rlike("^[0-9]{1,7}$"), counted)


def typed_cells(rows: DataFrame) -> DataFrame:
    """Every filled cell below the header of any known sheet, with its column's name and its text, number or date.

    Columns are named by the header, in upper case with ``_`` for runs of spaces. Columns of dates have no numbers.
    """
    body = sheet_body(rows, *HEADERS)
    cells = body.select("upload_id", "line_no", "sheet", "_hcells", F.posexplode("cells").alias("_place", "_cell"))
    name = F.upper(F.trim(F.try_element_at("_hcells", F.col("_place") + 1)))
    cells = cells.select("upload_id", "line_no", (F.col("_place") + 1).cast("int").alias("position"), "sheet",
                         F.regexp_replace(name, " +", "_").alias("column_name"), F.trim("_cell").alias("text_value"))
    dated = F.col("column_name").isin(DATE_COLUMNS)
    plain = F.regexp_replace(F.regexp_replace("text_value", "[, ]", ""), r"^\((.*)\)$", "-$1")
    number = F.when(plain.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), plain.try_cast("double"))
    return cells.filter("column_name <> '' and text_value <> ''").withColumns({
        "number_value": F.when(~dated, number), "date_value": F.when(dated, parse_date(F.col("text_value")))})


def branch_loan_exposures(rows: DataFrame) -> DataFrame:
    """Branch loan returns: code ``<port>[_Y][_RP]_<rw>`` decoded into an exposure row."""
    body = sheet_body(rows, "PortCdRW")
    code = F.trim(cell(1))
    body = body.filter(code.isNotNull() & (code != "") & (F.lower(code) != "total"))
    parts = F.split(code, "_")
    middle = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    port = F.element_at(parts, 1)
    rw = parse_number(F.element_at(parts, -1))
    amount = parse_number(cell(4))
    ccf = parse_number(cell(5))
    ccf_factor = F.when(port.startswith("B") & ccf.isNotNull(), ccf / 100.0).otherwise(F.lit(1.0))
    return body.select(
        "upload_id", "line_no",
        port.alias("port_cd"),
        F.exists(middle, lambda x: F.upper(x) == "Y").alias("short_term"),
        F.exists(middle, lambda x: x == "RP").alias("related_party"),
        rw.alias("risk_weight"),
        cell(2).alias("currency"),
        cell(3).alias("cust_name"),
        amount.alias("amount"),
        ccf_factor.alias("ccf_factor"),
        (amount * rw / 100.0 * ccf_factor).alias("rwa"),
    )


def ledger_exposures(rows: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Non-system ledger: one exposure per line and office column, amounts in thousands."""
    body = sheet_body(rows, "Item")
    port_text = F.trim(cell(2))
    body = body.filter(port_text.isNotNull() & (port_text != ""))
    rw_text = F.trim(cell(3))
    rw = parse_number(rw_text)
    sfx = F.regexp_extract(port_text, r"_([0-9]+)$", 1)
    strip_rw = (sfx != "") & (sfx.try_cast("double") == rw)
    base_port = F.when(strip_rw, F.regexp_replace(port_text, r"_[0-9]+$", "")).otherwise(port_text)
    lines = body.select(
        "upload_id", "line_no", "_hcells", "cells",
        F.regexp_replace(base_port, "_Y", "").alias("port_cd"),
        port_text.contains("_Y").alias("short_term"),
        rw.alias("risk_weight"),
    )
    offices = lines.select("*", F.posexplode("cells").alias("_pos", "_cell")).filter(F.col("_pos") >= 3)
    office = F.trim(F.try_element_at(F.col("_hcells"), (F.col("_pos") + 1).cast("int")))
    crm = parse_number(F.col("_cell")) * scale
    return (
        offices.select("upload_id", "line_no", office.alias("office"), "port_cd", "short_term", "risk_weight",
                       crm.alias("crm"))
        .filter(F.col("office").isNotNull() & (F.col("office") != "") & F.col("crm").isNotNull())
        .withColumn("rwa", F.col("crm") * F.col("risk_weight") / 100.0)
    )


def derivative_adjustments(rows: DataFrame, scale: float = 1000.0) -> DataFrame:
    """Derivative adjustment sheet: counterparty filled down; combined and consolidated rows."""
    body = sheet_body(rows, "Counterparty")
    w = Window.partitionBy("upload_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    body = body.withColumn("_cp", F.last(blank_null(cell(1)), ignorenulls=True).over(w)).filter(F.col("_cp").isNotNull())
    tenor_code = F.lower(F.trim(cell(3)))
    tenor = F.when(tenor_code == "a", "1Y").when(tenor_code == "b", "5Y").when(tenor_code == "c", "OVER5Y")

    def view(name: str, first: int) -> Column:
        cur, pot = parse_number(cell(first)), parse_number(cell(first + 1))
        return F.struct(
            F.lit(name).alias("view"),
            (cur.isNotNull() | pot.isNotNull()).alias("_has"),
            (F.coalesce(cur, F.lit(0.0)) * scale).alias("current_exp"),
            (F.coalesce(pot, F.lit(0.0)) * scale).alias("potential_exp"),
            parse_number(cell(first + 2)).alias("risk_weight"),
            F.trim(cell(first + 3)).alias("port_cd"),
        )

    out = body.select(
        "upload_id", "line_no", F.col("_cp").alias("counterparty"), F.trim(cell(2)).alias("product"),
        tenor.alias("tenor"), F.inline(F.array(view("COMBINED", 4), view("CONSOLIDATED", 10))),
    ).filter((F.col("view") == "COMBINED") | F.col("_has"))
    return out.select(
        "upload_id", "line_no", "view", "counterparty", "product", "tenor", "port_cd",
        "current_exp", "potential_exp", (F.col("current_exp") + F.col("potential_exp")).alias("crm"), "risk_weight",
    )


def lines(cells: DataFrame, header: str, texts: dict[str, str], numbers: dict[str, str]) -> DataFrame:
    """Typed cells of one kind of sheet laid out as lines again, with the named columns; ``header`` is its first column.

    Lines without a value in the first column are left out.
    """
    pick = lambda column, kind: F.max(F.when(F.col("column_name") == column, F.col(kind)))
    found = cells.groupBy("upload_id", "line_no").agg(
        pick(header, "text_value").alias("_first"), *[pick(c, "text_value").alias(name) for name, c in texts.items()],
        *[pick(c, "number_value").alias(name) for name, c in numbers.items()])
    return found.filter("_first is not null").drop("_first")


def taxi_shock_table(rows: DataFrame) -> DataFrame:
    """Taxi licence shocks: one row per licence (latest upload and line wins)."""
    numbers = {x.lower(): x for x in ("UNS_0", "UNS_20", "UNS_50", "DSR_N", "DSR_UP1", "DSR_UP2DN2", "DSR_UP3DN2")}
    typed = lines(typed_cells(rows), "LICNO", {"licence_no": "LICNO", "borrower_type": "CUST1"}, numbers)
    typed = typed.withColumn("borrower_type", F.upper("borrower_type"))
    return pick_first(typed, ["licence_no"], [desc_first("upload_id"), desc_first("line_no")], ["borrower_type", *numbers])


def mainland_list(rows: DataFrame) -> DataFrame:
    """Non-bank mainland exposure list: one row per account, first listing kept."""
    cells = typed_cells(rows.filter(F.col("sheet") == "nbmce_list"))
    typed = lines(cells, "ACCT_ID", {"account": "ACCT_ID", "_listed": "NBMCE_IND"}, {"on_exp": "ON_EXP", "off_exp": "OFF_EXP"})
    typed = typed.withColumns({"acct_key": acct_key("account"), "nbmce": F.coalesce(F.upper("_listed") == "Y", F.lit(False))}).filter("acct_key is not null")
    return pick_first(typed, ["acct_key"], [asc_first("upload_id"), asc_first("line_no")],
                      ["nbmce", "on_exp", "off_exp", "upload_id", "line_no"])


MANUAL_COLUMNS = ["source", "upload_id", "line_no", "part", "port_cd", "risk_weight", "crm", "rwa"]


def manual_exposures(rows: DataFrame) -> DataFrame:
    """Branch, ledger and derivative sheet exposures with a source tag, short-term flag, conversion factor and party."""
    no, one = F.lit(False), F.lit(1.0)
    branch = branch_loan_exposures(rows).select(
        F.lit("BRANCH").alias("source"), "upload_id", "line_no", F.lit(None).cast("string").alias("part"),
        "port_cd", "risk_weight", F.col("amount").alias("crm"), "rwa", "short_term", "ccf_factor", "related_party",
    )
    ledger = ledger_exposures(rows).select(
        F.lit("LEDGER").alias("source"), "upload_id", "line_no", F.col("office").alias("part"),
        "port_cd", "risk_weight", "crm", "rwa", "short_term", one.alias("ccf_factor"), no.alias("related_party"),
    )
    deriv = derivative_adjustments(rows).select(
        F.lit("DERIVATIVE").alias("source"), "upload_id", "line_no", F.col("view").alias("part"),
        "port_cd", "risk_weight", "crm", (F.col("crm") * F.col("risk_weight") / 100.0).alias("rwa"), no.alias("short_term"),
        one.alias("ccf_factor"), no.alias("related_party"),
    )
    return branch.unionByName(ledger).unionByName(deriv)


def stack_manual_exposures(rows: DataFrame) -> DataFrame:
    """Branch, ledger and derivative sheet exposures in one table with a source tag."""
    return manual_exposures(rows).select(*MANUAL_COLUMNS)
