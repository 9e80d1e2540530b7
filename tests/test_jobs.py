"""Storage, streaming and report jobs on small tables. All rows are made up for the tests."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditlens.operators import capital as cap
from creditlens.operators import institutions as inst
from creditlens.operators import scorecard as sc
from creditlens.operators import stress as st
from creditlens.operators.tables import number_within
from creditlens.plans import book, fact, landing, loans, reverse, stress
from creditlens.sources.tables import EXPOSURE_SCHEMA, drop_redelivered, read_exposures
from creditlens.streaming import ingest

MARCH = dt.datetime(2014, 3, 15)


def exposures(spark, rows, **defaults):
    """Rows of the extract from dictionaries; columns that are left out are null."""
    names = EXPOSURE_SCHEMA.fieldNames()
    rows = [{"extract_row_id": i, "entity": "KW", **defaults, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], EXPOSURE_SCHEMA)


@pytest.fixture
def small(spark, data_dir, tmp_path):
    """A copy of the smallest tables in a folder of its own, so that stored tables start out empty."""
    base = tmp_path / "base"
    shutil.copytree(os.path.join(data_dir, "sf0.001"), base)
    return str(base)


def test_a_stream_of_many_files_lands_every_row_once(spark, data_dir, tmp_path):
    source = read_exposures(spark, os.path.join(data_dir, "sf0.001")).orderBy("loaded_at")
    folder = tmp_path / "base" / "exposure_snapshots.parquet"
    expected = {r[0]: r[1] for r in source.filter("as_of_dt is not null").select("extract_row_id", F.last_day(F.to_date("as_of_dt"))).collect()}
    parts = source.withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc("loaded_at"))))
    for i in (3, 1, 4, 2):  # deliveries arrive in any order, with a stop after each
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(str(folder))
        landed = ingest.stream_exposure_ingest(spark, str(tmp_path / "base"), files_per_batch=1)
    rows = landed.select("extract_row_id", "report_month").collect()
    assert len(rows) == len(expected) and {r[0]: r[1] for r in rows} == expected


def test_a_replayed_batch_replaces_its_first_attempt(spark, tmp_path):
    rows = exposures(spark, [{}, {}, {}], as_of_dt=MARCH).withColumn("report_month", F.lit(dt.date(2014, 3, 31)))
    table = str(tmp_path / "landed")
    ingest.land_batch(rows.filter("extract_row_id < 2"), table, ingest.LANDED_SCHEMA, 0)
    for _ in range(2):
        ingest.land_batch(rows.unionAll(rows), table, ingest.LANDED_SCHEMA, 1)
    assert sorted(x[0] for x in ingest.landed(spark, table, ingest.LANDED_SCHEMA).select("extract_row_id").collect()) == [0, 1, 2]


def test_results_stay_readable_when_a_month_is_replaced(spark, small):
    for job in (lambda: landing.land_exposure_month(spark, small, replace=True), lambda: loans.build_loan_fact(spark, small),
                lambda: fact.build_exposure_fact(spark, small), lambda: stress.stress_report(spark, small)):
        first, second = job(), job()
        assert first.count() == second.count() > 0


def test_backfill_keeps_stored_months_and_adds_the_rest(spark, small):
    landing.land_exposure_month(spark, small)
    found = landing.exposure_history_backfill(spark, small)
    source = drop_redelivered(read_exposures(spark, small)).filter("as_of_dt is not null")
    assert found.count() == found.select("extract_row_id").distinct().count() == source.count()
    assert found.filter(F.last_day(F.to_date("as_of_dt")) != F.col("report_month")).count() == 0


def test_exported_text_comes_back_as_it_was(spark, tmp_path):
    names = ["  padded ", 'quote " and, comma', "line\nbreak", None, "back\\slash"]
    rows = exposures(spark, [{"cust_name": x} for x in names], as_of_dt=dt.datetime(2014, 12, 5, 1, 2, 3, 4))
    rows.write.parquet(str(tmp_path / "exposure_snapshots.parquet"))
    found = landing.export_fact_csv(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_unrated_institutions_have_no_notch_today(spark):
    scale = spark.createDataFrame([(n, n / 100, 20.0 * n, 10.0 * n) for n in range(1, 22)], "notch int, pd_avg double, rw_long double, rw_short double")
    base = exposures(spark, [{}, {}], appl_crm_amt_hke=100.0, appl_risk_weight=50.0, risk_weighted_amt_hke=50.0, port_cd="IV").withColumns(
        {"notch": F.when(F.col("extract_row_id") == 1, 20), "deleted": F.lit(False), "eliminated": F.lit(False), "unrated": F.lit(False)})
    found = {(r.extract_row_id, r.case_no): (r.notch, r.pd) for r in inst.institution_downgrade(base, scale).collect()}
    assert found == {(0, 0): (None, None), (0, 1): (3, 0.03), (0, 2): (11, 0.11), (1, 0): (20, 0.2), (1, 1): (21, 0.21), (1, 2): (20, 0.2)}


def test_amounts_are_split_under_a_null_portfolio(spark):
    rows = exposures(spark, [{}, {}, {"acct_id": "-"}, {"acct_id": None}], acct_id="A 1", orig_crm_amt_hke=30.0)
    found = {r.extract_row_id: (r.slice_count, r.orig_crm_trn) for r in cap.allocate_pre_crm(rows).collect()}
    assert found == {0: (2, 15.0), 1: (2, 15.0), 2: (1, 30.0), 3: (1, 30.0)}


def test_subsidiaries_have_corrections_of_their_own(spark):
    rows = exposures(spark, [
        {"entity": "cf", "port_cd": "IV", "orig_risk_weight": 100.0}, {"entity": "CF", "port_cd": "IV", "orig_risk_weight": 100.0, "coll_acct_id": "C1"},
        {"entity": "SZ", "port_cd": "B12"}, {"entity": "SZ", "port_cd": "B18"}], short_term_claim_ind="Y", appl_crm_amt_hke=200.0, risk_weighted_amt_hke=7.0)
    found = [(r.appl_risk_weight, r.rwa, r.flag_adj, r.deleted) for r in cap.correct_subsidiaries(cap.reclassify(rows)).orderBy("extract_row_id").collect()]
    assert found == [(50.0, 100.0, "8.1", False), (20.0, 40.0, "8.1", False), (None, 7.0, None, True), (None, 7.0, None, False)]


def parameters(spark, values):
    return spark.createDataFrame([(*key, s, v) for key, v in values.items() for s in range(4)], "segment string, type string, scenario int, value double")


FLAT = {("HK", "PROPERTY_PRICE_YOY"): 0.0, ("HK", "PROPERTY_COLL_HAIRCUT"): 0.0, ("CN", "PROPERTY_PRICE_YOY"): 0.0, ("CN", "PROPERTY_COLL_HAIRCUT"): 0.0}


def test_off_balance_loans_count_at_their_conversion_factor(spark):
    p = parameters(spark, {**FLAT, ("ALL", "LOAN_GROWTH"): 0.0, ("WBG", "NPL"): 0.1, ("WBG", "NPLBASE"): 0.0, ("WBG", "NPLCOV"): 0.5, ("WBG", "LGD"): 0.4})
    rows = exposures(spark, [{}, {}], port_cd="B3", ccf=50.0, appl_crm_amt_hke=100.0, appl_risk_weight=100.0, risk_weighted_amt_hke=50.0)
    rows = rows.withColumn("bu_group", F.when(F.col("extract_row_id") == 0, "WBG").otherwise("OTHER"))
    found = {(r.extract_row_id, r.scenario): r for r in st.stress_loan_book(rows, p).collect()}
    r = found[0, 2]
    assert (r.crm, r.ead, r.rwa, r.crm_npl, r.ia, r.ead_npl) == pytest.approx((90, 45, 45, 10, 1, 4)) and r.rwa_npl == pytest.approx(0.5 * (5 + 1.5 * 3))
    assert (found[0, 0].crm, found[0, 0].rwa, found[0, 0].ia) == (100, 50, None)
    assert {(found[1, s].crm, found[1, s].ead, found[1, s].rwa, found[1, s].ia) for s in range(4)} == {(100, 50, 50, None)}


def test_reverse_loans_use_one_set_of_parameters_per_segment(spark):
    p = parameters(spark, {(k, t): v for i, k in enumerate(reverse.LOAN_SEGMENTS.values()) for t, v in
                           {"LOAN_GROWTH": 0.0, "NPL": 0.1 * (i + 1), "NPLCOV": 0.5, "LGD": 0.4}.items()})
    rows = exposures(spark, [{}, {}, {}], port_cd="B3", ccf=50.0, appl_crm_amt_hke=100.0, appl_risk_weight=100.0, risk_weighted_amt_hke=50.0)
    rows = rows.withColumns({"rev_segment": F.element_at(F.array(*map(F.lit, reverse.LOAN_SEGMENTS)), (F.col("extract_row_id") + 1).cast("int")),
                             "icaap_bus_unit": F.lit("CBG")})
    found = {r.extract_row_id: (r.crm, r.ead, r.ia, r.ead_npl_secured) for r in reverse.stress_reverse_loans(rows, p).filter("scenario = 3").collect()}
    assert found == {i: pytest.approx((100 - n, (100 - n) / 2, 0.1 * n, 0.25 * n)) for i, n in enumerate((10, 20, 30))}


def test_banks_outside_the_bank_portfolios_keep_their_notch(spark):
    scale = spark.createDataFrame([(n, n / 100, 20.0 * n, 10.0 * n) for n in range(1, 22)], "notch int, pd_avg double, rw_long double, rw_short double")
    rows = exposures(spark, [{"port_cd": "IV"}, {"port_cd": "B3"}], ccf=50.0, appl_crm_amt_hke=100.0, appl_risk_weight=20.0).withColumns(
        {"notch": F.lit(5), "icaap_bus_unit": F.lit("TSY")})
    found = {r.extract_row_id: (r.notch_st, r.rw, r.ead) for r in st.stress_banks(rows, parameters(spark, {("FI", "NOTCH"): 2.0, ("FI", "LGD"): 0.5}), scale)
             .filter("scenario = 3").collect()}
    assert found == {0: (9, 180.0, 100.0), 1: (7, 20.0, 50.0)}


def test_a_mortgage_without_amount_or_collateral_does_not_stop_the_job(spark):
    p = parameters(spark, {**FLAT, ("ALL", "LOAN_GROWTH"): 0.0, ("RML", "NPL"): 0.1, ("RML", "NPLBASE"): 0.0, ("RML", "LGD"): 0.4})
    rows = exposures(spark, [{}], appl_crm_amt_hke=0.0, orig_ltv_ratio=50.0).withColumns({"acct_key": F.lit("A"), "icaap_bus_unit": F.lit("CBG")})
    rows = st.mortgage_ltv(rows, spark.createDataFrame([("A", 0.0)], "acct_key string, cmv double"))
    assert {(r.ltv, r.coverage) for r in st.stress_mortgages(rows, p).collect()} == {(None, 0.0)}


def test_numbers_within_a_key_can_be_long(spark):
    rows = number_within(spark.range(5), F.lit(1), "id", "k", "n", bucket_width=2, number_type="long")
    assert rows.select("k", "n").dtypes == [("k", "bigint"), ("n", "bigint")]
    assert sorted(x.k for x in rows.collect()) == [1, 2, 3, 4, 5]


def test_guarantee_slices_add_up_to_the_row(spark):
    rows = exposures(spark, [{}, {"appl_risk_weight": 100.0}], appl_crm_amt_hke=80.0, orig_risk_weight=100.0, appl_risk_weight=60.0).withColumn("guarantor_id", F.lit("G"))
    found = {(r.extract_row_id, r.slice_no): (r.flag_delete, r.appl_crm_amt_hke, r.risk_weighted_amt_hke) for r in fact.split_guaranteed_rows(rows).collect()}
    assert found[0, 0][0] == "SPLIT" and found[0, 1] == (None, 40.0, 8.0) and found[0, 2] == (None, 40.0, 40.0)
    assert set(found) == {(0, 0), (0, 1), (0, 2), (1, 0)}


def test_the_book_ties_to_its_sources_and_is_complete(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = book.capital_book(spark, base)
    assert rows.filter("cls is null or ind_bus_unit is null or bu_group is null or in_consolidated is null or in_solo is null").count() == 0
    assert rows.count() == rows.select(*book.BOOK_KEY).distinct().count()
    scoped, loans_ = book.capital_by_unit(spark, base), book.stress_loan_book(spark, base).filter("scenario = 0")
    total = rows.filter("in_solo").agg(F.sum("appl_crm_amt_hke")).first()[0]
    assert scoped.filter("scope = 'SOLO'").agg(F.sum("crm")).first()[0] == pytest.approx(total)
    assert loans_.count() == rows.filter(F.col("cls").isin(book.LOAN_CLASSES)).count()


def test_bad_applications_stay_bad(spark):
    apps = spark.createDataFrame([(str(i), "A", "PIL", dt.date(2010, 5, i + 1)) for i in range(1, 4)] + [("4", "D", "PIL", None)],
                                 "napsref string, cresult string, ccardtyp string, dapp_rec date")
    panel = [(str(i), mob, 1 if (i, mob) == (1, 4) else None) for i, last in ((1, 5), (2, 3), (3, 5), (4, 9)) for mob in range(1, last + 1)]
    found = {r.mob: (r.accounts, r.bad, r.bad_rate) for r in sc.vintage_bad_rates(apps, spark.createDataFrame(panel, "app string, mob int, bad int")).collect()}
    assert found == {1: (3, 0, 0), 2: (3, 0, 0), 3: (3, 0, 0), 4: (2, 1, 0.5), 5: (2, 1, 0.5)}


def test_hire_purchase_ids_are_completed(spark):
    rows = spark.createDataFrame([("HP", "P7", " 00-12 ", "B1a"), ("LN", "P1", "A 9", "B2d"), ("LN", "P1", "X", "C1"), ("LN", "P1", None, "B1a")],
                                 "appl_cd string, acct_prod string, acct_id string, map_row string")
    assert sorted(r[0] for r in reverse.property_list(rows).collect()) == ["01P70012", "A9"]
