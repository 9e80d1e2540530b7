"""Hand-computed cases for the formulas (inputs are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators import capital as cap
from creditlens.operators import institutions as inst
from creditlens.operators import monitoring as mon
from creditlens.operators import ratings as rt
from creditlens.operators import scorecard as sc
from creditlens.operators import stress as st

SCALE_ROWS = [(n, f"M{n}", f"S{n}", f"F{n}", n / 100.0, 20.0 * n, 10.0 * n) for n in range(1, 22)]
SCALE = "notch int, moody_s string, s_p string, fitch string, pd_avg double, rw_long double, rw_short double"


def test_impairment_kernel(spark):
    df = spark.createDataFrame([(1000.0,)], "crm double")
    grown = F.col("crm") * 1.1
    c = F.lit(0.6) * (1 - 0.2) * (1 - 0.25)
    k = st.impairment(grown, F.lit(0.05), c, F.lit(0.5))
    r = df.select(*[v.alias(n) for n, v in k.items()], (k["crm"] * 100 / 100.0).alias("rwa")).first()
    assert r.crm == pytest.approx(1045)
    assert r.crm_npl == pytest.approx(55)
    assert r.ia == pytest.approx(17.6)
    assert r.rwa == pytest.approx(1045)
    assert r.rwa_npl == pytest.approx(46.2)
    assert r.ead_npl == pytest.approx(37.4)


def _params(spark, rows):
    return spark.createDataFrame(rows, "segment string, type string, scenario int, value double")


def test_derivative_multiplier_example(spark):
    seg = spark.createDataFrame(
        [(1, "DERIVATIVE", "B10", 100.0, 0.0, 100.0, 70.0, 50.0, 35.0, None)],
        "extract_row_id long, segment string, port_cd string, cur_exp_amt_hke double, potent_exp_amt_hke double, "
        "orig_crm_amt_hke double, appl_crm_amt_hke double, appl_risk_weight double, risk_weighted_amt_hke double, "
        "coll_acct_id string")
    p = _params(spark, [("DERIV", "CURR_EXP_MULTIPLIER", s, 2.5) for s in range(4)]
                + [("DERIV", "NPL", s, 0.0) for s in range(4)])
    out = {r.scenario: r for r in st.stress_derivatives(seg, p).collect()}
    assert out[0].crm == 70.0
    assert out[1].crm == pytest.approx(220.0)
    assert out[1].crm_npl == 0.0


def test_collateral_floor(spark):
    alloc = spark.createDataFrame([("A1", "TD", -5.0, 3.0)],
                                  "acct_id string, coll_typ string, allocated_cmv_hke double, residual_cmv_hke double")
    r = cap.collateral_by_type(alloc).first()
    assert (r.allocated_td, r.residual_td, r.total_td) == (0.0, 3.0, 3.0)
    assert (r.allocated_dp, r.total_all) == (0.0, 3.0)


def test_second_best_of_distinct_notches(spark):
    scale = spark.createDataFrame(SCALE_ROWS, SCALE)
    rows = [("A", "LOC", "MOODY_S", "M3"), ("B", "LOC", "MOODY_S", "M3"), ("B", "LOC", "S_P", "S5"),
            ("B", "LOC", "FITCH", "F9"), ("C", "LOC", "MOODY_S", "M3"), ("C", "LOC", "S_P", "S3"),
            ("C", "LOC", "FITCH", "F9"), ("D", "LOC", "S_P", "unknown")]
    ratings = spark.createDataFrame(rows, "rm_cust_id string, ccy_group string, agency string, grade string").withColumn(
        "subject_kind", F.lit("ISSUER"))
    got = {r.rm_cust_id: (r.notch, r.notch_count) for r in rt.issuer_ratings(ratings, scale).collect()}
    assert got == {"A": (3, 1), "B": (5, 3), "C": (9, 2)}


def test_institution_downgrade_cases(spark):
    scale = spark.createDataFrame(SCALE_ROWS, SCALE)
    base = spark.createDataFrame(
        [(1, 5, False, False, "IV", 100.0, 50.0, 50.0, None), (2, 14, False, False, "IV", 100.0, 50.0, 50.0, None)],
        "extract_row_id long, notch int, deleted boolean, eliminated boolean, port_cd string, appl_crm_amt_hke double, "
        "appl_risk_weight double, risk_weighted_amt_hke double, ccf double")
    got = sorted((r.extract_row_id, r.case_no, r.notch) for r in inst.institution_downgrade(base, scale).collect())
    assert [n for (_, _, n) in got] == [5, 8, 11, 14, 17, 14]


def test_spread_rounding(spark):
    df = spark.createDataFrame([(1.5,), (-1.7,), (None,)], "amount double")
    assert [r[0] for r in df.select(mon.rounded_amount()).collect()] == [2, -1, 0]


def test_residual_maturity_small_balances(spark):
    rows = [(1, dt.datetime(2014, 6, 1), 50.0, "VI"), (2, dt.datetime(2014, 6, 1), 51.0, "VI"),
            (3, None, 500.0, "VI"), (4, dt.datetime(2016, 12, 31), 10.0, "VI")]
    df = spark.createDataFrame(rows, "extract_row_id long, acct_mat_dt timestamp_ntz, amount double, orig_port_cd string")
    got = {r.extract_row_id: (r.years, r.reason) for r in mon.residual_maturity(df, dt.date(2014, 12, 31)).collect()}
    assert got[1] == (20.0, "MATURED_SMALL")
    assert got[2] == (0.0, "OTHER")
    assert got[3] == (0.0, "UNDATED_SMALL")
    assert got[4] == (pytest.approx(731 / 365.0), "REMAINING")


def test_application_debt_and_dti(spark):
    df = spark.createDataFrame(
        [("1", 1000.0, 900.0, 100.0, 200.0, 500.0, 3600.0, "A", None, dt.date(2008, 1, 1), dt.date(1990, 12, 31))],
        "napsref string, xtotcr1 double, xtotused1 double, xtotinst1 double, ahousing double, anewlmt double, "
        "apr_inc double, cresult string, decline_reasons array<string>, dapp_rec date, dbirth date")
    r = sc.application_features(df).first()
    assert (r.debt, r.dti, r.age) == (pytest.approx(360.0), pytest.approx(10.0), 18)


def test_outcome_months(spark):
    rows = [("0001", "CRD", 201001, 60, 0), ("0001", "CRD", 201003, 0, 0), ("0001", "CRD", 201004, 95, 0)]
    perf = spark.createDataFrame(
        rows, "napsref string, src string, rpt_mth int, kdaydelq int, kcycdue int").withColumns({
            "ncard": F.lit("1"), "ncustalt": F.lit("0"), "cpriblk": F.lit(None).cast("string"),
            "cstatus": F.lit(""), "acurbal": F.lit(10.0)})
    panel = sc.performance_panel(sc.performance_flags(perf))
    assert sorted(r.mob for r in panel.collect()) == [1, 3, 4]
    apps = perf.sparkSession.createDataFrame([("0001",)], "napsref string")
    o = sc.application_outcomes(apps, panel).first()
    assert (o.status, o.first_ind, o.first_bad, o.second_60) == ("BOTH", 1, 4, 4)


def test_migration_uses_exact_quotas(spark):
    rows = [(i, "PIL", "M2", "35") for i in range(10)] + [(100, "PIL", "M2", "60")]
    loans = spark.createDataFrame(rows, "loan_row_id long, prod_typ string, delq_bucket string, dsr_text string")
    counts = {(r.band, r.to_bucket): r.accounts for r in st.migration_counts(st.migrate_delinquency(loans)).collect()}
    assert counts == {(2, "M2"): 8, (2, "M3"): 2, (4, "M2"): 1}


def test_reclassify_rules_in_order(spark):
    rows = [(1, "cf", "LN", "IX", "IX", 75.0, 75.0, None, 1000.0, 750.0, "N", "P01"),
            (2, "KW", "CC", "DUMMY", "DUMMY", 100.0, 100.0, None, 100.0, 100.0, "N", "MPA")]
    df = spark.createDataFrame(rows, "extract_row_id long, entity string, appl_cd string, port_cd string, "
                               "orig_port_cd string, appl_risk_weight double, orig_risk_weight double, "
                               "orig_ltv_ratio double, appl_crm_amt_hke double, risk_weighted_amt_hke double, "
                               "short_term_claim_ind string, acct_prod string")
    got = {r.extract_row_id: r for r in cap.reclassify(df).collect()}
    assert (got[1].appl_risk_weight, got[1].flag_adj, got[1].rwa) == (35.0, "20", 350.0)
    assert (got[2].port_cd, got[2].appl_risk_weight, got[2].flag_adj) == ("IX", 35.0, "6")


def test_allocation_sums_to_repeated_amount(spark):
    rows = [(i, "IV", "A-1", 90.0) for i in range(3)] + [(9, "IV", None, 40.0)]
    df = spark.createDataFrame(rows, "extract_row_id long, orig_port_cd string, acct_id string, orig_crm_amt_hke double")
    got = {r.extract_row_id: (r.slice_count, r.orig_crm_trn) for r in cap.allocate_pre_crm(df).collect()}
    assert got == {0: (3, 30.0), 1: (3, 30.0), 2: (3, 30.0), 9: (1, 40.0)}


def test_debt_ratio_and_exclusions_of_applications(spark):
    columns = [*sc.PREDICTORS]
    values = {"xtotinst1": 100.0, "xtotused1": 500.0, "aother_inc": 50.0, "apr_inc": 1000.0, "ade_inc": 1200.0, "amthinst": 100.0,
              "xtotcr1": 900.0, "acrtlmt": 300.0, "areqlnamt": 450.0}
    row = spark.range(1).select(F.lit("A").alias("decision"), F.lit(None).cast("int").alias("sample_exclusion"), F.lit("1").alias("app"),
                                F.lit(0).alias("ind_bad"), *[F.lit(values.get(c)).cast("double").alias(c) for c in columns])
    r = sc.model_matrix(row).first()
    assert (r.x_81, r.x_82) == (pytest.approx(0.5), pytest.approx(2.0))
    rows = [("1", ["36", "33"], "A1", 30), ("2", [], " ", 30), ("3", [], "A1", 30), ("4", None, "A1", 70)]
    apps = spark.createDataFrame(rows, "napsref string, decline_reasons array<string>, cinctyp string, age int").withColumns(
        {c: F.lit("N") for c in ("nstaff", "fvip", "cfraud", "cbankrupt")} | {"cclass": F.lit("A"), "cincproof": F.lit("Y"), "cresult": F.lit("D")})
    assert {r.napsref: r.exclusion for r in sc.application_exclusions(apps).collect()} == {"1": 200, "2": 220, "3": None, "4": 180}
