"""Rows of the delivery table are shuffled without the texts that describe their placement."""

import re
from datetime import date

import pytest
from pyspark.sql import types as T

from tablewright.operators import delivery as D
from tablewright.operators.relational import key_for_values
from tablewright.plans import campaign
from tablewright.sources.tables import AD_DELIVERY, DELIVERY_DIMENSIONS, HIERARCHY_COLUMNS


@pytest.fixture()
def delivery(spark):
    # Rows made up for the test: the second is sent again, and the others differ from it in NULL, padding or an empty text.
    blank = dict.fromkeys(AD_DELIVERY.fieldNames())
    texts = [{"buy": "b", "brand": "x OMD"}, {"buy": "b", "brand": "x OMD"}, {"buy": "b ", "brand": "x OMD"},
             {"buy": "b", "brand": "x OMD", "client_code": ""}, {"buy": "b", "brand": "x OMD", "product_code": ""}]
    return spark.createDataFrame([blank | t | {"impressions": 2} for t in texts], AD_DELIVERY)


def shuffled_with_rows(df, capsys) -> set[str]:
    """Columns that are shuffled together with impressions."""
    df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    columns = [{c.split("#")[0].strip() for c in found.split(",")} for found in inputs]
    return set().union(*(c for c in columns if c & {"impressions", "sum"}))


def test_resent_rows_are_dropped_without_moving_texts(spark, delivery, scratch_dir, capsys):
    delivery.write.parquet(f"{scratch_dir}/ad_delivery.parquet")
    kept = campaign.dedupe_delivery(spark, scratch_dir)
    assert sorted(map(str, kept.collect())) == sorted(map(str, delivery.distinct().collect()))
    assert kept.count() == 4 and kept.schema == delivery.schema
    assert {"impressions"} <= shuffled_with_rows(kept, capsys) <= {"__placement", *D.ROW_COLUMNS}


def test_values_share_a_key_only_if_equal(spark):
    rows = spark.createDataFrame([("1:a", None), ("1:a", ""), (None, "1:a"), ("", "1:a"), ("1", ":a"), ("1:", "a"), ("1:", "a")], "a string, b string")
    short, values = key_for_values(rows, ["a", "b"], "key")
    assert short.distinct().count() == values.count() == 6
    assert short.count() == 7


@pytest.fixture()
def shuffle_joins(spark):
    """Small tables are joined as large ones are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_published_rows_meet_the_hierarchy_without_moving_texts(spark, shuffle_joins, capsys):
    # Rows made up for the test: two weeks of one placement, whose campaign has two hierarchy rows, and one of a campaign without any.
    texts = dict.fromkeys(D.WEEKLY_GROUP_COLUMNS, "x") | dict.fromkeys(("bda_start_week", "bda_end_week"), date(2023, 7, 3))
    clean = spark.createDataFrame(
        [{c: (texts | {"campaign_id": campaign_id, "dma": dma})[c] for c in DELIVERY_DIMENSIONS} | {"impressions": 2}
         for campaign_id, dma in ((1, "a"), (1, "b"), (2, "a"))],
        T.StructType([*[AD_DELIVERY[c] for c in DELIVERY_DIMENSIONS], AD_DELIVERY["impressions"]]))
    brands = spark.createDataFrame([("x", "brand")], f"donovon_code string, {D.BRAND_COLUMN} string")
    hierarchy = spark.createDataFrame(
        [(1, *[key] * len(HIERARCHY_COLUMNS)) for key in ("h", "i")], ", ".join(["campaign_id bigint", *[f"`{c}` string" for c in HIERARCHY_COLUMNS]]))
    for hot in ([], [1]):
        rows = D.publishable_rows(clean, brands, hierarchy, "FY24Q1", hot_campaigns=hot)
        assert sorted((r.campaign_id, r.dma, r.Event_Key or "", r.impressions) for r in rows.collect()) == [
            (1, "A", "h", 2), (1, "A", "i", 2), (1, "B", "h", 2), (1, "B", "i", 2), (2, "A", "", 2)]
        assert shuffled_with_rows(rows, capsys) <= {"__placement", "sum", *D.ROW_COLUMNS}
