"""Weekly series and period comparison on made-up delivery rows."""

import datetime as dt

import pytest

from tablewright.plans import campaign as C
from tablewright.sources.tables import AD_DELIVERY, read_table
from tests_support import delivery_rows

START, END = dt.date(2024, 1, 1), dt.date(2024, 1, 28)


@pytest.fixture()
def delivery(spark):
    def row(day, impressions, **other):
        start = dt.date(2024, 1, day)
        return delivery_rows(r0={"bda_start_week": start, "bda_end_week": start + dt.timedelta(6), "impressions": impressions, **other})[0]

    return spark.createDataFrame([
        row(1, 10), row(1, None, media_channel=" tv　"), row(15, 5, dma="North,EAST "), row(15, 2, media_channel=None),
        row(8, 7, dma=None, media_channel="radio"), row(29, 100), row(1, 100, brand="agencyomd"), row(1, 100, buy="a DART buy"), row(1, 100, buy=None),
    ], AD_DELIVERY)


def test_series_have_every_week(delivery):
    found = {}
    for r in C.media_series(delivery, START, END).collect():
        assert r.week_end - r.week_start == dt.timedelta(6)
        found.setdefault(r.media_channel, {})[r.week_start.day] = r.impressions
    assert found == {"tv": {1: 10, 8: 0, 15: 5, 22: 0}, None: {1: 0, 8: 0, 15: 2, 22: 0}, "radio": {1: 0, 8: 7, 15: 0, 22: 0}}
    assert C.media_series(delivery.limit(0), START, END).count() == 0


def test_comparison_covers_pairs_of_either_period(delivery):
    rows = C.compare_periods(delivery, "2024-01-08", "2024-01-21", "2024-01-01", "2024-01-07").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("NORTH-EAST", "tv", 5, 10, -5, -0.5), ("NORTH-EAST", None, 2, 0, 2, None), (None, "radio", 7, 0, 7, None)], key=str)


def test_comparison_reads_the_delivery_once_and_filters_in_the_scan(spark, small_dir):
    usual = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = C.compare_periods(read_table(spark, small_dir, "ad_delivery"), "2023-10-02", "2023-12-31", "2023-07-03", "2023-10-01")
    text = plan._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", usual)
    assert text.count("FileScan") == 1 and "GreaterThanOrEqual(bda_start_week,2023-07-03)" in text


def test_written_series_is_sorted_and_complete(spark, small_dir, scratch_dir):
    written = C.weekly_media_series(spark, small_dir, out_dir=f"{scratch_dir}/series")
    rows = written.coalesce(1).collect()
    keys = [((r.product_code_brand_name or "").encode(), (r.media_channel or "").encode(), r.week_start) for r in rows]
    assert keys == sorted(keys) and len(rows) % 104 == 0
    extract = C.extract_period_impressions(spark, small_dir, *C.WHOLE_SPAN)
    assert sum(r.impressions for r in rows) == extract.agg({"impressions": "sum"}).first()[0]


def test_comparison_sheet_reads_back_whole(spark, small_dir, scratch_dir):
    sheet = C.quarter_comparison(spark, small_dir, out_dir=f"{scratch_dir}/sheet")
    for column, period in (("impressions", ("2023-10-02", "2023-12-31")), ("previous_impressions", C.EXTRACT_PERIOD)):
        assert sheet.agg({column: "sum"}).first()[0] == C.extract_period_impressions(spark, small_dir, *period).agg({"impressions": "sum"}).first()[0]
