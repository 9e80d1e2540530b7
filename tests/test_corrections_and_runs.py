"""Manual corrections, stored months and runs, and overlaid sources. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from creditlens.operators import affordability
from creditlens.operators import capital as cap
from creditlens.operators import corrections as cor
from creditlens.operators import scorecard as sc
from creditlens.operators import stress as st
from creditlens.operators.tables import crosstab
from creditlens.plans import comparison, landing, stress
from creditlens.sources import extracts, sheets
from creditlens.sources import landing as store
from creditlens.sources.parameters import effective_parameters
from creditlens.sources.tables import EXPOSURE_SCHEMA
from tests.test_jobs import exposures, small

RULES = "entry_id long, adj_no int, stage string, mode string, effective_from date, effective_to date, entity string, appl_cd string, port_cd string, " \
        "acct_id string, new_port_cd string, new_risk_weight double, new_crm_amt_hke double"
DAY, LATE = dt.date(2014, 12, 31), dt.date(2099, 12, 31)


def corrected(spark, rows, rules):
    """Rows after both stages, by row id or entry id."""
    live = cor.rules_in_force(spark.createDataFrame(rules, RULES), DAY)
    e = cor.apply_corrections(cor.start_corrections(exposures(spark, rows)), live, cor.EXTRACT)
    return {x.entry_id or x.extract_row_id: x for x in cor.apply_corrections(cap.reclassify(e), live, cor.FINAL).collect()}


def test_corrections_apply_in_order_at_both_stages(spark):
    rows = [
        {"appl_cd": "OL", "port_cd": "DUMMY", "orig_port_cd": "DUMMY", "acct_id": "A-1", "appl_crm_amt_hke": 100.0, "appl_risk_weight": 50.0, "risk_weighted_amt_hke": 50.0},
        {"appl_cd": "LN", "port_cd": " B1a ", "acct_id": "A 2", "appl_crm_amt_hke": 200.0, "appl_risk_weight": 100.0, "risk_weighted_amt_hke": 40.0, "ccf": 20.0},
        {"appl_cd": "LN", "port_cd": None, "appl_crm_amt_hke": 10.0, "appl_risk_weight": 100.0, "risk_weighted_amt_hke": 10.0},
    ]
    found = corrected(spark, rows, [
        (101, 1, " extract", "u", None, LATE, " kw ", "ol", "DUMMY", "", None, 80.0, None),       # before the standing rules move the row to VI
        (102, 2, "FINAL", "U", None, LATE, "KW", None, "DUMMY", None, None, 999.0, None),         # which leaves nothing for this one
        (103, 3, "FINAL", "U", None, LATE, None, None, "VI", None, "IV", None, None),
        (104, 4, "FINAL", "U", None, LATE, None, None, None, "A2", None, 50.0, 300.0),
        (105, 5, "FINAL", "U", None, dt.date(2014, 12, 30), "KW", None, None, None, "X", 1.0, 1.0),  # expired
        (106, 6, "FINAL", "U", None, None, "KW", None, None, None, "X", 1.0, 1.0),                # without an end
        (107, 7, "FINAL", "U", dt.date(2015, 1, 1), LATE, "KW", None, None, None, "X", 1.0, 1.0),  # not begun
    ])
    assert (found[0].port_cd, found[0].appl_risk_weight, found[0].rwa, found[0].adj_no) == ("IV", 80.0, 80.0, 3)
    assert (found[0].port_cd_before, found[0].risk_weight_before, found[0].rwa_before) == ("DUMMY", 50.0, 50.0)
    assert (found[1].appl_crm_amt_hke, found[1].rwa, found[1].adj_no, found[1].port_cd_before) == (300.0, pytest.approx(30.0), 4, "B1a")
    assert (found[2].port_cd, found[2].rwa, found[2].adj_no) == (None, 10.0, None)


def test_added_rows_meet_only_later_rules(spark):
    found = corrected(spark, [{"port_cd": "VI", "appl_crm_amt_hke": 1.0}], [
        (101, 5, "EXTRACT", "I", None, LATE, "KW", "OL", "DUMMY", None, None, 100.0, 40.0),
        (102, 5, "FINAL", "I", None, LATE, "KW", "LN", "VI", None, None, 100.0, 60.0),
        (103, 4, "FINAL", "U", None, LATE, None, None, "VI", None, None, 10.0, None),
        (104, 5, "FINAL", "U", None, LATE, None, "LN", None, None, None, None, 70.0),
        (105, 6, "FINAL", "I", None, LATE, "KW", "LN", "VI", None, None, 100.0, None),  # no amount
    ])
    assert set(found) == {0, 101, 102}
    assert (found[101].port_cd, found[101].rwa, found[101].adj_no) == ("VI", 4.0, 4)
    assert (found[102].appl_crm_amt_hke, found[102].rwa, found[102].adj_no) == (70.0, 70.0, 5)


def test_a_month_replaced_by_no_rows_is_empty(spark, tmp_path):
    rows, base = exposures(spark, [{}, {}, {}]), str(tmp_path)
    other = dt.date(2014, 11, 30)
    assert store.write_month(spark, base, "t", rows, other).count() == 3
    assert store.write_month(spark, base, "t", rows, DAY).count() == 3
    assert store.write_month(spark, base, "t", rows.limit(0), DAY, replace=True).count() == 0
    assert store.write_month(spark, base, "t", rows, DAY).count() == 0  # stored, though empty
    assert store.write_month(spark, base, "t", rows.limit(0), other).count() == 3


def test_backfill_goes_on_after_a_stop_between_months(spark, small, monkeypatch):
    land, seen = landing.land_exposure_month, []

    def stop_at_the_third(*args):
        seen.append(args[2])
        if len(seen) == 3:
            raise KeyboardInterrupt
        return land(*args)

    monkeypatch.setattr(landing, "land_exposure_month", stop_at_the_third)
    with pytest.raises(KeyboardInterrupt):
        landing.exposure_history_backfill(spark, small)
    held = store.stored_months(spark, f"{store.output_root(spark, small)}/exposure_month")
    assert list(held) == [x.isoformat() for x in seen[:2]]
    landing.exposure_history_backfill(spark, small)
    after = store.stored_months(spark, f"{store.output_root(spark, small)}/exposure_month")
    assert len(after) == 6 and all(after[x] == held[x] for x in held)


def test_sheet_derivatives_keep_their_amounts(spark, data_dir):
    base = data_dir + "/sf0.001"
    book = stress.segmented_book(spark, base)
    for build, run in ((comparison.RUNS["ST"], "ST"), (comparison.RUNS["RST"], "RST")):
        rows = build(spark, base, run=run, book=book).where("source = 'DERIVATIVE' and cls = '14'")
        assert rows.count() > 0
        assert rows.where("crm is distinct from crm_actual or rwa is distinct from rwa_actual").count() == 0


def test_runs_are_stored_side_by_side(spark, small):
    first = {(x.run, x.scope, x.scenario): x for x in comparison.compare_stress_runs(spark, small).collect()}
    assert len(first) == 32
    for scope in ("CONSOLIDATED", "SOLO"):
        actual = [x.actual_rwa for (_, s, _), x in first.items() if s == scope]
        assert max(actual) == pytest.approx(min(actual))
    root = f"{store.output_root(spark, small)}/stress_mart"
    held = {run: store.stored_months(spark, f"{root}/run={run}") for run in comparison.RUNS}
    comparison.store_mart(spark, small, "ICAAP")
    comparison.store_mart(spark, small, "ICAAP", dt.date(2014, 11, 30))
    after = {run: store.stored_months(spark, f"{root}/run={run}") for run in comparison.RUNS}
    assert {run for run in held if after[run] != held[run]} == {"ICAAP"} and len(after["ICAAP"]) == 2


def test_each_month_has_its_own_parameters(spark):
    line = "line_no int, run string, segment string, type string, effective_from date, effective_to date, base double, mild double, medium double, severe double"
    rows = [(1, "ST", "ALL", "LOAN_GOWTH", None, dt.date(2014, 11, 30), 0.1, 0.1, 0.1, 0.1), (2, "ST", "ALL", "LOAN_GROWTH", dt.date(2014, 11, 30), LATE, 0.2, 0.2, 0.2, 0.2),
            (3, "ST", "ALL", "LOAN_GROWTH", dt.date(2014, 12, 1), None, 0.9, 0.9, 0.9, 0.9)]
    months = spark.createDataFrame([(dt.date(2014, x, 30 if x != 12 else 31),) for x in (9, 11, 12)], "report_month date")
    found = effective_parameters(spark.createDataFrame(rows, line), "ST", months)
    assert {x.report_month.month: x.value for x in found.collect()} == {9: 0.1, 11: 0.2, 12: 0.2}
    cash = spark.createDataFrame([(m, "CASH", "VIII", None, 100.0, 0.0, None) for m in (dt.date(2014, 9, 30), DAY)],
                                 "report_month date, segment string, port_cd string, icaap_bus_unit string, appl_crm_amt_hke double, risk_weighted_amt_hke double, ccf double")
    assert {(x[0].month, round(x.crm)) for x in st.stress_cash(cash, found, ["report_month"]).collect()} == {(9, 110), (12, 120)}


def test_the_trend_equals_single_months(spark, data_dir):
    base = data_dir + "/sf0.001"
    trend = {(x.month, x.scope, x.cls, x.scenario): x for x in stress.stress_trend(spark, base).collect()}
    for month in (dt.date(2014, 8, 31), DAY):
        alone = stress.stress_report(spark, base, month).groupBy("scope", "cls", "scenario").agg(*[F.sum(c).alias(c) for c in ("rwa_actual", "crm", "ia", "rwa_total")]).collect()
        assert len(alone) == sum(key[0] == month for key in trend)
        for x in alone:
            y = trend[month, x.scope, x.cls, x.scenario]
            assert [x.rwa_actual, x.crm, x.ia, x.rwa_total] == [None if v is None else pytest.approx(v) for v in (y.actual_rwa, y.crm, y.ia, y.rwa_total)]


def test_sources_are_laid_over_each_other(spark):
    loans = spark.createDataFrame([(i, f"0-{i}") for i in range(4)], "loan_row_id long, acct_id string")
    applied = spark.createDataFrame([(i, f"00{i + 1}", 40.0, 9.0, 700) for i in range(4)], "loan_row_id long, napsref string, dsr double, income double, bureau_score int")
    predictors = spark.createDataFrame([(1, "1", 12), (2, "1", 24), (3, "4", None)], "entry_id long, napsref string, tenor int")
    early, late = dt.date(2014, 7, 1), dt.date(2014, 8, 1)
    updates = spark.createDataFrame([
        (10, "credit_line ", "00", late, None, 36, 1.0, 1), (11, "CREDIT_LINE", "00", early, 99.0, 99, 2.0, 2), (12, "MANUAL", "0 0", early, 55.0, None, None, None),
        (13, "MANUAL", "01", late, 1.0, 1, 1.0, 1), (14, "MANUAL", "01", late, None, None, 5.0, None),       # same day: the later entry, nulls included
        (15, "CREDIT_LINE", "02", late, None, None, None, None), (16, "MANUAL", "03", dt.date(2015, 1, 1), 1.0, 1, 1.0, 1),  # entered after the day
    ], "entry_id long, source string, acct_id string, entered_on date, dsr double, tenor int, income double, bureau_score int")
    found = affordability.current_affordability(loans, applied, predictors, updates, DAY)
    assert sorted(tuple(x) for x in found.collect()) == [
        (0, 55.0, 36, 1.0, 1, "MANUAL"), (1, 40.0, None, 5.0, 700, "APPLICATION"), (2, None, None, None, None, None), (3, 40.0, None, 9.0, 700, "APPLICATION")]


def test_crosstab_has_a_fixed_layout(spark):
    rows = spark.createDataFrame([("x", "a", "P", 1.5), ("x", "a", "Q-1", 2.0), ("x", "b", "P", None)], "g string, r string, c string, v double")
    layout = ("g", ["x", "y"]), ("r", ["a", "b"]), ("c", {"P": "p", "Q-1": "q_1"}), "v"
    assert sorted(tuple(x) for x in crosstab(rows, *layout).collect()) == [
        ("x", "TOTAL", 1.5, 2.0, 3.5), ("x", "a", 1.5, 2.0, 3.5), ("x", "b", 0.0, 0.0, 0.0)] + [("y", r, 0.0, 0.0, 0.0) for r in ("TOTAL", "a", "b")]
    with pytest.raises(Exception, match="outside the layout"):
        crosstab(rows.withColumn("c", F.lit("other")), *layout).collect()


def test_broken_lines_are_kept_apart(spark, tmp_path):
    rows = exposures(spark, [{"cust_name": x} for x in ('a "quoted", name', "two\nlines", " padded ", "Total")], as_of_dt=dt.datetime(2014, 12, 5))
    store.write_csv(spark, str(tmp_path), "x", rows.coalesce(1), DAY)
    folder = store.current_csv(spark, str(tmp_path), "x", DAY)
    tail = "," * (len(EXPOSURE_SCHEMA) - 2)
    header = ",".join(EXPOSURE_SCHEMA.fieldNames())
    (tmp_path / "more.csv").write_text(f"{header}\n\nTotal,4\n9{tail}\nx{tail},\n9{tail},,\n7,8\n")
    good, bad = extracts.read_extract(spark, [folder, str(tmp_path / "more.csv")], EXPOSURE_SCHEMA)
    assert sorted(x.cust_name for x in good.where("cust_name is not null").collect()) == sorted(x.cust_name for x in rows.collect())
    assert sorted((x.line[:1], x.reason) for x in bad.collect()) == [("7", "FIELDS"), ("9", "FIELDS"), ("9", "FIELDS"), ("x", "VALUE")]


def test_cells_are_typed_by_their_column(spark):
    rows = [(1, "any", 1, ["Report of", "2014"]), (1, "any", 2, [" licno ", "Due  Date", "", "Amount"]), (1, "any", 3, ["T1", "41000", "lost", "(1,234.5)"]),
            (1, "any", 4, ["T2", "20140231", None, "12 000"]), (1, "any", 5, ["Total", "20140228", None, "n/a"]), (2, "other", 1, ["no header"])]
    found = sheets.typed_cells(spark.createDataFrame(rows, "upload_id long, sheet string, line_no int, cells array<string>")).where("position > 1")
    assert sorted((x.line_no, x.column_name, x.number_value, x.date_value) for x in found.collect()) == [
        (3, "AMOUNT", -1234.5, None), (3, "DUE_DATE", None, dt.date(2012, 4, 1)), (4, "AMOUNT", 12000.0, None), (4, "DUE_DATE", None, None),
        (5, "AMOUNT", None, None), (5, "DUE_DATE", None, dt.date(2014, 2, 28))]


def test_characteristics_match_a_plain_version(spark):
    pick = random.Random(2)
    rows = [(pick.random() < 0.3, pick.choice([" a", "B", None, "1b2"]), pick.choice([None, *range(7)]), pick.gauss(0, 1) if i % 9 else None) for i in range(400)]
    found = sc.characteristic_analysis(spark.createDataFrame(rows, "bad boolean, cpost string, few int, many double"), ["cpost"], ["few", "many"])
    expected, totals = {}, [sum(not x[0] for x in rows), sum(x[0] for x in rows)]
    for place, name in ((1, "cpost"), (2, "few"), (3, "many")):
        held = sorted(x[place] for x in rows if x[place] is not None and name != "cpost")
        for x in rows:
            v = x[place]
            kind = "MISSING" if v is None else {"a": "A", "B": "B", "1b2": "1B2"}[v.strip()] if name == "cpost" else str(10 * sum(y < v for y in held) // len(held))
            expected.setdefault((name, kind), [0, 0])[x[0]] += 1
    got = {(x.predictor, x.attribute): x for x in found.collect()}
    assert {key: [x.goods, x.bads] for key, x in got.items()} == expected
    for name in ("cpost", "few", "many"):
        shares = [(g / totals[0], b / totals[1]) for (n, _), (g, b) in expected.items() if n == name and g and b]
        value = sum((g - b) * math.log(g / b) for g, b in shares)
        assert all(x.information_value == pytest.approx(value) for (n, _), x in got.items() if n == name)
