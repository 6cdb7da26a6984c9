"""Coverage gaps, service areas, latest enrollment and market shares on made-up plans."""

import datetime as dt

from tablewright.operators.clean import fill_nulls
from tablewright.operators.schema import ENROLLMENT_TRENDS
from tablewright.plans import benefits as B
from tablewright.plans.enrollment import market_share
from tablewright.sources.tables import CONDITION_NAMES, CONDITION_POSITIONS, PLAN_BENEFITS, PLAN_LANDSCAPE


def test_a_gap_is_a_top_condition_that_no_program_covers(spark):
    prevalence = spark.createDataFrame([
        ("S", "one", 0.5, 0.2, None), ("S", "tie", 0.5, 0.5, 0.1), ("S", "none", None, None, None), ("S", "far", 0.1, 0.2, 0.3), ("S", "empty", 0.4, 0.1, 0.1),
    ], "State string, County string, Heart double, Lung double, Unmapped double")
    names = spark.createDataFrame([(1, "Heart"), (2, "Lung"), (3, "Unmapped")], CONDITION_NAMES)
    positions = spark.createDataFrame([("ssbci", 1, "pos_20"), ("vbid", 2, "pos_1"), ("uf", 9, "pos_1")], CONDITION_POSITIONS)
    benefits = spark.createDataFrame([
        ("heart", 2024, 0, "1", None, None), ("lung", 2024, 1, "2", None, "1" + "0" * 10), ("lung", 2024, 2, None, "0", None),
    ], PLAN_BENEFITS)
    land = spark.createDataFrame([
        ("S", "one", "lung", 2024), ("S", "one", "nothing", 2024), ("S", "one", "lung", 2024), ("S", "tie", "lung", 2024), ("S", "far", "heart", 2024),
        ("T", "one", "heart", 2024),
    ], PLAN_LANDSCAPE)
    rows = B.coverage_gaps(land, benefits, prevalence, names, positions).collect()
    assert sorted(map(tuple, rows)) == [
        ("S", "empty", "Heart", 0.4, 0), ("S", "far", "Unmapped", 0.3, 1), ("S", "one", "Heart", 0.5, 2), ("S", "tie", "Heart", 0.5, 1)]


def test_service_area_changes_between_neighbouring_years(spark):
    land = [("S", "a", "p", 2020), ("S", " a ", "p", 2021), ("S", "b", "p", 2021), ("S", "b", "p", 2021), ("S", "a", "old", 2020), ("S", "a", "p", 2023)]
    rows = B.service_area_changes(spark.createDataFrame(land, PLAN_LANDSCAPE)).collect()
    assert sorted(map(tuple, rows)) == [("S", "a", "old", 2021, "left", True), ("S", "b", "p", 2021, "entered", False)]


def enrollment(spark, rows):
    names = ["Key_Cp_Id", "State", "County", "Year", "Month", "enrollments", "Parent_Organization"]
    schema = ENROLLMENT_TRENDS.spark_schema()
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in schema.fields) for r in rows], schema)


def test_latest_month_counts_once(spark):
    rows = [("H1", "S", "c", 2024, "2024-02", 5.0, "b"), ("H1", "S", "c", 2024, "2024-11", 7.0, "b"), ("H1", "S", "c", 2024, "2024-11", 7.0, "a"),
            ("H1", "S", "c", 2024, "2024-11", None, None), ("H1", "S", "c", 2024, "2024-13", 99.0, "0"), ("H1", "S", "c", 2024, "2024-12\n", 99.0, "0"),
            ("H2", "S", "c", 2024, None, 99.0, "0")]
    found = B.latest_enrollment(enrollment(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("H1", "S", "c", 2024, dt.date(2024, 11, 1), 7.0, "a")]


def test_fill_leaves_dates_alone(spark):
    row = spark.createDataFrame([(None,) * 6], "a int, b double, c string, d date, e timestamp, f boolean")
    assert tuple(fill_nulls(row).first()) == (0, 0.0, "0", None, None, False)
    assert tuple(fill_nulls(row, 7, ["a", "c"]).first()) == (7, None, "7", None, None, None)


def test_model_table_has_the_scores_of_every_year(spark, small_dir, scratch_dir):
    table = B.plan_model_table(spark, small_dir, out_dir=f"{scratch_dir}/model")
    scores = B.benefit_score_all_programs(spark, small_dir).drop("total_score")
    assert sorted(map(str, table.where("Year = 2024").select(scores.columns).collect())) == sorted(map(str, scores.collect()))
    assert table.where(" OR ".join(f"`{c}` IS NULL" for c in table.columns if c != "latest_month")).count() == 0


def test_market_shares_rank_ties_alike(spark):
    rows = [("1", "S", "c", 2024, "m", 6.0, "x"), ("1", "S", "c", 2024, "m", 6.0, "x"), ("2", "S", "c", 2024, "m", 6.0, "y"), ("3", "S", "c", 2024, "m", 4.0, None),
            ("4", "S", "c", 2024, "m", None, None), ("5", "S", "c", 2024, "n", None, "x"), ("6", None, "c", 2024, "m", 1.0, "x")]
    found = {(r.State, r.Month, r.Parent_Organization): (r.enrollments, r.missing_rows, r.share, r["rank"]) for r in market_share(enrollment(spark, rows)).collect()}
    assert found == {("S", "m", "x"): (6.0, 0, 0.375, 1), ("S", "m", "y"): (6.0, 0, 0.375, 1), ("S", "m", None): (4.0, 1, 0.25, 3),
                     ("S", "n", "x"): (0.0, 1, None, 1), (None, "m", "x"): (1.0, 0, 1.0, 1)}
