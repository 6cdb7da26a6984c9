"""Refresh outcomes on planted defects, publish-once safety and multi-period runs."""

import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import campaign as C
from tests_support import PARAMS, delivery_rows, tables

def run(spark, root, delivery=None, brand=None, hierarchy=None, params=PARAMS):
    layout = C.RefreshLayout(root)
    return C.run_refresh(*tables(spark, delivery or delivery_rows(), brand, hierarchy), params, layout), layout


def test_clean_run_publishes_once(spark, scratch_dir):
    result, layout = run(spark, scratch_dir)
    assert result.status == "success"
    out = C.published_or_empty(spark, layout, "T1").collect()
    assert [(r.dma, r.impressions, r.Event_Key, r.tactic, r.refresh_qtr) for r in sorted(out, key=lambda r: r.bda_start_week)] == [
        ("NORTH-EAST", 10, "E1", "DCM", "T1"), ("NORTH-EAST", 5, "E1", "DCM", "T1")]
    again, _ = run(spark, scratch_dir)
    assert again.status == "failed" and "exists" in again.reason
    assert C.published_or_empty(spark, layout, "T1").count() == 2
    first = spark.read.parquet(result.copies[0]).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, out))


def test_rerun_after_stop_completes_both_copies(spark, scratch_dir):
    layout = C.RefreshLayout(scratch_dir)
    # A stopped run leaves an attempt folder without its commit marker.
    stale = f"{layout.destinations[-1]}/T1/attempt-stopped"
    spark.createDataFrame([(1,)], "x int").write.parquet(stale)
    os.remove(os.path.join(stale, "_SUCCESS"))
    result, layout = run(spark, scratch_dir)
    assert result.status == "success"
    assert C.published_or_empty(spark, layout, "T1").count() == 2


def test_no_rows_in_period_fails(spark, scratch_dir):
    params = {"start_date": "2020-01-01", "end_date": "2020-03-31", "refresh_qtr": "T0"}
    result, _ = run(spark, scratch_dir, params=params)
    assert result.status == "failed"


def test_repeated_brand_code_fails_with_report(spark, scratch_dir):
    result, _ = run(spark, scratch_dir, brand=[("P1", "Brand One"), ("P1", "Brand One")])
    assert result.status == "failed" and "duplicate_brand_code" in result.reports


def test_null_product_code_holds(spark, scratch_dir):
    result, _ = run(spark, scratch_dir, delivery=delivery_rows(r1={"product_code": None}))
    assert result.status == "pending" and "null_product_code" in result.reports


def test_campaign_with_two_buys_holds(spark, scratch_dir):
    result, _ = run(spark, scratch_dir, delivery=delivery_rows(r1={"buy": "buy2"}))
    assert result.status == "pending" and "multiple_buy" in result.reports


def test_unmapped_code_passes_gate_then_fails_on_null_brand(spark, scratch_dir):
    result, _ = run(spark, scratch_dir, delivery=delivery_rows(r1={"product_code": "P9"}))
    assert result.status == "failed" and "unmapped_product_code" in result.reports
    assert "null_brand_names" in result.reports


def test_null_market_succeeds_and_loses_its_rows(spark, scratch_dir):
    result, layout = run(spark, scratch_dir, delivery=delivery_rows(r1={"dma": None}))
    assert result.status == "success"
    assert C.published_or_empty(spark, layout, "T1").agg(F.sum("impressions")).first()[0] == 10


def test_missing_hierarchy_succeeds_with_exceptions(spark, scratch_dir):
    result, layout = run(spark, scratch_dir, hierarchy=[(2, "E2", "Event", "N", "C", "Ch", "BC", "MT", None, None)])
    assert result.status == "success" and "hierarchy_exceptions" in result.reports


def test_conflicting_hierarchy_repeats_rows(spark, scratch_dir):
    h = [(1, "E1", "Event", "N", "C", "Ch", "BC", "MT", None, None), (1, "E9", "Other", "N", "C", "Ch", "BC", "MT", None, None)]
    result, layout = run(spark, scratch_dir, hierarchy=h)
    assert result.status == "success"
    assert C.published_or_empty(spark, layout, "T1").agg(F.sum("impressions")).first()[0] == 30


def test_refresh_takes_exactly_its_parameters(spark, scratch_dir):
    with pytest.raises(ValueError):
        run(spark, scratch_dir, params={"start_date": "2024-01-01", "end_date": "2024-01-14"})


def test_many_periods_decide_as_single_runs(spark, small_dir, scratch_dir):
    delivery, brand_map, hierarchy = C._tables(spark, small_dir)
    quarters = C.fiscal_quarters(8)
    together = C.run_refreshes(delivery, brand_map, hierarchy, quarters, C.RefreshLayout(scratch_dir + "/all"))
    for i, params in enumerate(quarters):
        alone = C.run_refresh(delivery, brand_map, hierarchy, params, C.RefreshLayout(f"{scratch_dir}/one{i}"))
        assert (alone.status, alone.published_rows) == (together[i].status, together[i].published_rows)


def test_fiscal_quarter_labels():
    q = C.fiscal_quarters(8)
    assert [x["refresh_qtr"] for x in q] == ["FY24Q1", "FY24Q2", "FY24Q3", "FY24Q4", "FY25Q1", "FY25Q2", "FY25Q3", "FY25Q4"]
    assert q[0]["end_date"] == "2023-10-01" and q[7]["end_date"] == "2025-06-29"


def test_reconciliation_balances_and_matches_published(spark, sf_dir, scratch_dir):
    rec = {r.refresh_qtr: r for r in C.impressions_reconciliation(spark, sf_dir).collect()}
    assert all(r.balanced for r in rec.values())
    delivery, brand_map, hierarchy = C._tables(spark, sf_dir)
    layout = C.RefreshLayout(scratch_dir)
    first = C.fiscal_quarters(1)[0]
    assert C.run_refresh(delivery, brand_map, hierarchy, first, layout).status == "success"
    published = C.published_or_empty(spark, layout, "FY24Q1").agg(F.sum("impressions")).first()[0]
    assert published == rec["FY24Q1"].published_impressions


def test_report_summary_matches_stand_alone_reports(spark, sf_dir):
    summary = {(r.refresh_qtr, r.check): r.rows for r in C.refresh_report_summary(spark, sf_dir).collect()}
    # FY24Q3 is the stand-alone reports' period (2024-01-01 to 2024-03-31).
    for check, job in (("null_product_code", C.null_product_code_report),
                       ("multiple_buy", C.multiple_buy_report),
                       ("unmapped_product_code", C.unmapped_product_code_report)):
        assert summary.get(("FY24Q3", check), 0) == job(spark, sf_dir).count()
    assert summary.get(("FY24Q1", "hierarchy_exceptions"), 0) == C.hierarchy_exceptions_report(spark, sf_dir).count()


def test_reconciliation_notices_rows_that_a_join_multiplies(spark):
    def balance(brand):
        row = C.reconcile_impressions(*tables(spark, delivery_rows(), brand), [PARAMS]).first()
        return row.extract_impressions, row.weekly_impressions, row.balanced

    assert balance([("P1", "One")]) == (15, 15, True)
    assert balance([("P1", "One"), ("P1", "Two")]) == (15, 30, False)
