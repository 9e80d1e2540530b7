"""Worked cases of ratings, disclosures, listings and checks. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators import capital as capital_operators
from creditlens.operators import loans as ln
from creditlens.operators import monitoring as mon
from creditlens.operators import ratings as rt
from creditlens.operators import scorecard as sc
from creditlens.plans import book, capital, fact, monitoring, reconcile, reverse
from tests.test_jobs import exposures
from tests.test_worked_cases import SCALE, SCALE_ROWS

DECEMBER = dt.datetime(2014, 12, 31)


def test_ratings_come_from_bond_customer_guarantor_or_proxy(spark):
    scale = spark.createDataFrame(SCALE_ROWS, SCALE)
    ratings = spark.createDataFrame(
        [("ISSUER", "C1", "LOC", "S_P", "S9", None), ("ISSUER", "G1", "LOC", "S_P", "S2", None), ("ISSUER", "C1", "FGN", "S_P", "S3", None),
         ("BOND", None, None, "S_P", "S7e", "B")],
        "subject_kind string, rm_cust_id string, ccy_group string, agency string, grade string, bond_secid string").withColumns(
            {x: F.lit("1") for x in ("bond_cc", "bond_pt", "bond_inv")})
    guarantors = spark.createDataFrame([("CA", 1, 1, "F", "G1", "Guarantor", None)], "coll_acct_id string, rec_nbr int, chg_pri_nbr int, fac_ref string, "
                                       "guartor_cust_sec_id string, guartor_name_1 string, guartor_name_2 string")
    covered = {"coll_acct_id": "CA", "coll_rec_nbr": 1, "coll_chg_pri_nbr": 1, "fac_ref": "F"}
    rows = [
        ({"exp_ref": "B-1-1-1", "cust_sec_id": "C1", **covered}, 7, "BOND"),
        ({"cust_sec_id": "C1", **covered}, 9, "CUSTOMER"),
        ({"cust_sec_id": "C1", "country_cd": "US"}, 3, "CUSTOMER"),               # foreign currency
        ({"cust_sec_id": "X", **covered}, 2, "GUARANTOR"),
        ({"cust_sec_id": "X"}, None, None),
        ({"cust_sec_id": "C1", "port_cd": "IV", "appl_risk_weight": 20.0}, 4, "CUSTOMER"),  # capped
        ({"cust_sec_id": "C1", "port_cd": "IV", "appl_risk_weight": 20.0, "short_term_claim_ind": "Y"}, 9, "CUSTOMER"),
        *[({"cust_sec_id": "X", "port_cd": "V", "appl_risk_weight": w, "short_term_claim_ind": s}, n, "PROXY" if n else None)
          for s, w, n in (("Y", 20.0, 8), ("Y", 50.0, 12), ("Y", 100.0, None), ("N", 20.0, 4), ("N", 50.0, 8), ("N", 100.0, 12), ("N", 150.0, None))],
    ]
    e = exposures(spark, [x for x, _, _ in rows], port_cd="VI", curr_cd="HKD", country_cd="HK")
    found = fact.assign_rating_to(e, rt.issuer_ratings(ratings, scale), rt.bond_ratings(ratings, scale), guarantors, scale)
    assert {x.extract_row_id: (x.notch, x.notch_source) for x in found.collect()} == {i: (n, s) for i, (_, n, s) in enumerate(rows)}


def test_exposures_without_guarantor_or_customer_spread_over_the_tasks(spark):
    scale = spark.createDataFrame(SCALE_ROWS, SCALE)
    issuers = spark.createDataFrame([("C1", "LOC", 3)], "rm_cust_id string, ccy_group string, notch int")
    bonds = spark.createDataFrame([("B", 3)], "bond_key string, notch int")
    guarantors = spark.createDataFrame([("CA", 1, 1, "F", "G1", "Guarantor", None)], "coll_acct_id string, rec_nbr int, chg_pri_nbr int, fac_ref string, "
                                       "guartor_cust_sec_id string, guartor_name_1 string, guartor_name_2 string")
    rows = exposures(spark, [{}] * 400, curr_cd="HKD", country_cd="HK").withColumns({"upload_id": F.col("extract_row_id"), "extract_row_id": F.lit(None).cast("long")})
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rated = fact.assign_rating_to(rows, issuers, bonds, guarantors, scale)
        for found in (rated, capital_operators.allocate_pre_crm(rated)):
            sizes = [x["count"] for x in found.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]
            assert sum(sizes) == 400 and max(sizes) < 100
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_partly_guaranteed_rows_are_split(spark):
    rows = [{"orig_risk_weight": 100.0, "appl_risk_weight": 60.0, "appl_crm_amt_hke": 200.0}, {"orig_risk_weight": 20.0, "appl_risk_weight": 10.0, "appl_crm_amt_hke": 1.0},
            {"orig_risk_weight": 100.0, "appl_risk_weight": 10.0, "appl_crm_amt_hke": 50.0}, {"orig_risk_weight": 100.0, "appl_risk_weight": 60.0}]
    found = fact.split_guaranteed_rows(exposures(spark, rows).withColumn("guarantor_id", F.lit("G"))).collect()
    assert {(x.extract_row_id, x.slice_no): (x.flag_delete, x.appl_crm_amt_hke, x.appl_risk_weight) for x in found} == {
        (0, 0): ("SPLIT", 200.0, 60.0), (0, 1): (None, 100.0, 20.0), (0, 2): (None, 100.0, 100.0), (1, 0): (None, 1.0, 10.0),
        (2, 0): ("SPLIT", 50.0, 10.0), (2, 1): (None, 50.0, 20.0), (2, 2): (None, 0.0, 100.0), (3, 0): (None, None, 60.0)}


def test_cva_disclosure_leaves_out_eliminated_rows(spark):
    rows = [("A", None, True, 10.0), ("A", None, False, 5.0), ("B", None, False, 1.0), ("C", 3, True, 99.0), (" C ", 4, True, 99.0), ("D", 2, True, 99.0)]
    found = mon.cva_disclosure(spark.createDataFrame(rows, "cust_sec_id string, elim_lvl int, rated boolean, ead double"))
    assert {tuple(x) for x in found.collect()} == {("RATED", 1, 10.0), ("UNRATED", 2, 6.0), ("TOTAL", 3, 16.0), ("COUNTERPARTIES_ELIM_GT2", 1, None)}


def test_securities_are_listed_by_selection(spark, tmp_path):
    rows = [{"acct_prod": "AFS1"}, {"fac_typ": "AFS", "entity": "SZ"}, {"port_cd": "B16"}, {"exp_ref": "R1", "acct_id": "leg"}, {"exp_ref": "R1"}, {"exp_ref": "R2"},
            {"acct_prod": "HTM", "acct_id": "book"}, {}]
    e = exposures(spark, rows, as_of_dt=DECEMBER, appl_crm_amt_hke=2.0, risk_weighted_amt_hke=1.0, appl_cd="LN")
    e.write.parquet(str(tmp_path / "exposure_snapshots.parquet"))
    keys = ["entity", "appl_cd", "acct_id", "orig_port_cd", "port_cd", "coll_acct_id", "coll_rec_nbr", "coll_chg_pri_nbr"]
    detail = e.where("acct_id is not null").select(F.col("extract_row_id").alias("detail_row_id"), "as_of_dt", *keys, F.col("acct_id").alias("bal_ogl_acct"), *[
        F.lit(None).cast("string").alias(x) for x in ("icaap_bus_unit", "icaap_coll_typ", "icaap_cntr_typ", "icaap_prod_cd", "icaap_team_desc", "on_off_ind", "alco_prod_cd")],
        F.lit(None).cast("int").alias("elim_lvl"))
    detail.write.parquet(str(tmp_path / "capital_details.parquet"))
    found = monitoring.debt_security_listing(spark, str(tmp_path), ledger_accounts=["book"], repo_accounts=["leg"]).collect()
    listed = {}
    for x in found:
        if x.row_type == "ROW":
            listed.setdefault(x.selection, set()).add(x.extract_row_id)
    assert listed == {"AFS_PRODUCT": {0}, "AFS_FACILITY": {1}, "REPO_PORT": {2}, "REPO_LEDGER": {3, 4}, "HTM_PRODUCT": {6}, "LEDGER_book": {6}}
    totals = {x.selection: (x.row_count, x.appl_crm_amt_hke, x.risk_weighted_amt_hke) for x in found if x.row_type == "TOTAL"}
    assert totals == {name: (len(ids), 2.0 * len(ids), 1.0 * len(ids)) for name, ids in listed.items()}


def test_return_lines_follow_portfolio_term_and_weight(spark):
    cases = [("Ia", False, 0.0, 1), ("Ib", False, 100.0, 7), ("IV", False, 20.0, 21), ("IV", True, 20.0, 25), ("V", True, 20.0, 29), ("VIIIa", False, 75.0, 52),
             ("IX", False, 35.0, 54), ("IX", False, 35.5, 99), ("VI", False, None, 99), (None, None, 20.0, 99), ("XX", False, 0.0, 99)]
    rows = spark.createDataFrame(cases, "port_cd string, short_term boolean, appl_risk_weight double, expected int")
    assert rows.where(reconcile.return_line() != F.col("expected")).collect() == []


def test_sample_exclusions_take_the_first_reason(spark):
    received = dt.date(2010, 5, 1)
    apps = [("1", "A", 120, received), ("2", "D", None, received), ("3", "C", None, received), ("4", "A", None, received), ("5", "A", None, received),
            ("6", "A", None, received), ("7", "A", None, received), ("8", "A", None, received), ("9", "D", 120, received), ("10", "A", None, dt.date(2010, 1, 1))]
    features = spark.createDataFrame(apps, "napsref string, decision string, exclusion int, dapp_rec date").withColumn("ccardtyp", F.lit("PIL"))
    outcomes = spark.createDataFrame([
        ("1", "BOTH", 1, None, False), ("2", "BOTH", None, None, True), ("5", "BOTH", None, 2, True), ("6", "BOTH", None, 12, False), ("7", "BOTH", 3, 1, True),
        ("8", "BOTH", 13, 13, False)], "app string, status string, first_bad int, first_ind int, ever_excluded boolean")
    found = sc.development_sample(features, outcomes, dt.date(2010, 1, 1), dt.date(2011, 1, 1)).collect()
    assert {x.app: (x.sample_exclusion, x.ind_bad) for x in found} == {
        "1": (2, 1), "2": (3, 0), "3": (3, 0), "4": (4, 0), "5": (5, 0), "6": (6, 0), "7": (None, 1), "8": (None, 0), "9": (2, 0)}


def test_views_of_the_report_on_loans(spark):
    rows = [("1", "PBG", "BJ", "C1"), ("2", "PBG", "HKCBF", "C1"), ("3", "PBG", "RBG", "C1"), ("4", "WBG", "CBG", "C1"), ("5", "WBG", None, "C2")]
    loans = spark.createDataFrame([(*x, 10.0, i == 2, False) for i, x in enumerate(rows)],
                                  "acct_key string, book string, bu string, cust_sec_id string, prin_hke double, classified boolean, deleted boolean")
    collateral = spark.createDataFrame([("3", 4.0, 1.0)], "acct_key string, total_all double, total_dp double")
    found = {(x.view, x.bu, x.classified): (x.accounts, x.principal, x.collateral) for x in ln.npl_views(loans, collateral, ["C2"]).collect()}
    assert {view: n for (view, bu, cls), (n, _, _) in found.items() if (bu, cls) == ("TOTAL", "ALL")} == {
        "ALL": 5, "WHOLESALE": 2, "WHOLESALE_REST": 1, "RETAIL": 3, "RETAIL_LOCAL": 2, "RETAIL_BANK": 1}
    assert found["RETAIL", "TOTAL", "Y"] == (1, 10.0, 4.0) and found["WHOLESALE", None, "ALL"] == (1, 10.0, 0.0)


def test_securities_extract_holds_the_mild_scenario(spark, data_dir):
    base = data_dir + "/sf0.001"
    found = {x.extract_row_id: x for x in reverse.securities_extract(spark, base).collect()}
    counted = {x[0] for x in book.reporting_scope(spark, base).where("in_consolidated").select("extract_row_id").collect()}
    securities = {x[0] for x in capital.flag_debt_securities(spark, base).where("is_afs").select("extract_row_id").collect()}
    assert securities & counted <= found.keys() and found.keys() - {None} <= counted
    assert {i for i, x in found.items() if i is not None and x.port_cd not in ("B16", "B17")} <= securities
    for x in found.values():
        assert x.rw_mild is None or x.rwa_mild == pytest.approx(x.crm_mild * x.rw_mild / 100)
