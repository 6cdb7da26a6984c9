"""Physical-plan properties: pushdown, pruning, broadcast mappings, no Python in the hot path."""

import io
from contextlib import redirect_stdout

from tablewright.operators import delivery as D
from tablewright.plans import benefits as B
from tablewright.plans import campaign as C
from tablewright.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_extract_filters_reach_the_scan(spark, sf_dir):
    p = plan(C.extract_period_impressions(spark, sf_dir))
    scan = p[p.index("Scan parquet"):]
    assert "PushedFilters" in scan
    for pushed in ("bda_start_week", "bda_end_week", "StringEndsWith(brand,OMD)", "StringContains(buy,BidManager)"):
        assert pushed in scan
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "loaded_at" not in read_schema


def test_scores_broadcast_county_weights_and_use_no_python(spark, sf_dir):
    p = plan(B.score_program(spark, sf_dir, B.SSBCI))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_weekly_join_broadcasts_brand_map(spark, sf_dir):
    clean = D.clean_delivery(C.extract_period_impressions(spark, sf_dir))
    lookup = D.dedupe_brand_map(D.clean_brand_map(read_table(spark, sf_dir, "brand_map")))
    p = plan(D.weekly_brand_impressions(clean, lookup))
    assert "BroadcastHashJoin" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_prunes_columns_for_plan_flags(spark, sf_dir):
    p = plan(B.plan_flag_totals(spark, sf_dir))
    read_schema = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "pbp_b19b_states_ehc_uf" not in read_schema and "pbp_b19b_states_ehc_vbd" not in read_schema
