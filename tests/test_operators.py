"""Generic operators on small rows with NULLs, repeats and padded names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators import clean as P
from tablewright.operators import quality as Q
from tablewright.operators import relational as R
from tablewright.operators.schema import ENROLLMENT_TRENDS, conform_schema


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 10), ("b", None, 5), (None, 2, None), (None, None, None), (" c ", 3, 7)],
        "k string, g int, v int",
    )


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_projection_and_cleaning(spark, people):
    assert P.select_columns(people, ["v", "k"]).columns == ["v", "k"]
    assert P.drop_columns(people, ["g", "missing"]).columns == ["k", "v"]
    assert P.rename_columns(people, {"k": "key"}).columns[0] == "key"
    assert P.add_constants(people, {"tactic": "DCM", "none": None}).select("tactic", "none").first() == ("DCM", None)
    assert P.filter_equals(people, "k", "a").count() == 2
    assert P.filter_null(people, "k").count() == 2
    assert P.drop_all_null_rows(people).count() == 5
    filled = {r.k for r in P.fill_nulls(people).collect()}
    assert "0" in filled and None not in filled
    assert bag(P.trim_values(people).select("k"))[("c",)] == 1
    padded = spark.createDataFrame([(1, 2)], "` a ` int, `b\t` int")
    assert P.trim_column_names(padded).columns == ["a", "b"]
    with pytest.raises(ValueError):
        P.trim_column_names(spark.createDataFrame([(1, 2)], "`A` int, ` a` int"))
    assert P.replace_value(people, "k", {"a": "z"}).where("k = 'z'").count() == 2


def test_period_and_like_filters(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.date(2024, 1, 7), "xOMD", "ok"), (dt.date(2023, 12, 25), dt.date(2023, 12, 31), "xOMD", "ok"),
         (dt.date(2024, 1, 8), dt.date(2024, 1, 14), "xomd", "ok"), (dt.date(2024, 1, 8), dt.date(2024, 1, 14), "xOMD", "aDARTb"),
         (dt.date(2024, 1, 8), dt.date(2024, 1, 14), None, "ok"), (dt.date(2024, 1, 8), dt.date(2024, 1, 14), "xOMD", None)],
        "s date, e date, brand string, buy string",
    )
    period = P.filter_period(df, "s", "e", "2024-01-01", "2024-01-14")
    assert period.count() == 5
    kept = P.filter_like(period, ("brand", "OMD"), {"buy": ["DART", "BidManager"]})
    assert kept.count() == 1


def test_joins_match_nulls_only_when_asked(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([("a", "A"), (None, "N"), ("a", "A2")], "k string, y string")
    lj = bag(R.left_join(left, right, ["k"]))
    assert lj == Counter({("a", 1, "A"): 1, ("a", 1, "A2"): 1, (None, 2, "N"): 1, ("b", 3, None): 1})
    look = bag(R.lookup_join(left, right.dropDuplicates(["k"]).withColumnRenamed("k", "code"), "k", "code"))
    assert (None, 2, "N") in look
    inner = R.inner_join(left, right.withColumnRenamed("k", "k2"), ["k"], ["k2"])
    assert inner.count() == 2
    assert R.semi_join(left, right, "k").count() == 1
    assert R.anti_join(left, right, "k").count() == 2
    assert R.anti_join(left, right, "k", null_safe=True).count() == 1


def test_aggregations(spark, people):
    s = bag(R.group_sum(people, ["k"], "v"))
    assert s[("a", 20)] == 1 and s[(None, None)] == 1
    assert (None, None) not in bag(R.group_sum(people, ["k"], "v", drop_null_keys=True))
    assert bag(R.group_sum_all_except(people.select("k", "g", "v"), "v")) == Counter(
        {(1, "a", 20): 1, (3, " c ", 7): 1})
    txt = spark.createDataFrame([("k", "b", 1), ("k", "a", 2)], "key string, t string, n int")
    assert R.group_sum_all(txt, ["key"]).first() == ("k", "ab", 3)
    cd = spark.createDataFrame([(1, "x"), (1, "y"), (1, None), (2, "x"), (None, "p"), (None, "q")], "c int, b string")
    assert bag(R.count_distinct_having(cd, "c", "b")) == Counter({(1, 2): 1, (None, 2): 1})
    vc = R.value_counts(people, "k").collect()
    assert vc[0] == ("a", 2) and all(r.k is not None for r in vc)
    assert R.distinct_values(people, "k").count() == 4
    assert R.drop_duplicate_rows(people).count() == 5
    prof = {r.column: r for r in R.profile_columns(people).collect()}
    assert (prof["g"].type, prof["g"].nulls, prof["g"].rows) == ("int", 2, 6)


def test_reshaping_round_trip(spark):
    wide = spark.createDataFrame([("s", 1.0, None), ("t", 2.0, 3.0)], "id string, pos_1 double, pos_2 double")
    long = R.unpivot_rest(wide, ["id"])
    assert long.count() == 4 and long.where("value IS NULL").count() == 1
    back = R.pivot_sum(long, ["id"], "variable", "value", ["pos_1", "pos_2", "pos_3"])
    assert back.columns == ["id", "pos_1", "pos_2", "pos_3"]
    rows = {r.id: r for r in back.collect()}
    assert (rows["t"].pos_1, rows["t"].pos_2, rows["t"].pos_3) == (2.0, 3.0, 0.0)
    assert R.unpivot_columns(wide, ["id"], ["pos_2"]).count() == 2


def test_windows_sorts_and_unions(spark, people):
    dup = R.duplicate_key_rows(people, ["k", "g"], count_col="n")
    assert bag(dup.select("k", "n")) == Counter({("a", 2): 2})
    assert R.preview(people, 2, ["k", "g"]).collect()[0].k is None
    assert R.sort_by_keys(people.where("k IS NOT NULL"), ["k"]).first().k == " c "
    u = R.union_periods([people.select("k"), people.select("k", "g")])
    assert u.columns == ["k", "g"] and u.count() == 12


def test_checks(spark, people):
    assert Q.check_not_empty(people.limit(0)).first().failures == 1
    assert Q.check_not_empty(people).first().failures == 0
    assert bag(Q.check_unique_key(people, ["k"])) == Counter({("a",): 2, (None,): 2})
    assert bag(Q.check_null_key(people, "g", ["k"], "v")) == Counter({("b", 5): 1, (None, 0): 1})
    mapping = people.sparkSession.createDataFrame([("a",)], "code string")
    assert bag(Q.check_unmapped_codes(people, mapping, "k", "code", ["k"], "v")) == Counter({("b", 5): 1, (" c ", 7): 1})
    card = Q.check_join_cardinality(people, people.select(F.col("k").alias("code")), "k", "code").first()
    assert (card.rows_before, card.rows_after, card.passed) == (6, 10, False)
    assert Q.check_enriched_not_null(people, "v").count() == 2
    assert Q.report_exceptions(people, "g", ["k"]).columns == ["k"]
    assert Q.check_primary_key(people, ["k"]).count() == 4
    fk = Q.check_foreign_key(people, mapping, "k", "code")
    assert bag(fk.select("k")) == Counter({("b",): 1, (" c ",): 1})
    long_names = people.sparkSession.createDataFrame([("abcdef", None), ("ab", "x")], "name string, other string")
    found = Q.check_column_constraints(long_names, [Q.ColumnRule("name", max_length=3), Q.ColumnRule("other", not_null=True)])
    assert bag(found.select("column", "rule")) == Counter({("name", "length"): 1, ("other", "not_null"): 1})


def test_conform_schema_by_name(spark):
    raw = spark.createDataFrame([("2024", "1,234", "x")], "Year string, enrollments string, Extra string")
    out = conform_schema(raw, "TrendsCwWithPredictions")
    assert out.columns == ENROLLMENT_TRENDS.names
    row = out.first()
    assert (row.Year, row.enrollments, row.County) == (2024, None, None)


def test_row_functions(spark):
    from tablewright.functions.masks import mask_decode
    from tablewright.functions.text import normalize_label

    df = spark.createDataFrame([("0120", "a/b, c")], "m string, dma string")
    assert mask_decode(df, "m", 4).select("pos_1", "pos_2", "pos_3", "pos_4").first() == (0, 1, None, 0)
    assert df.select(normalize_label(F.col("dma"))).first()[0] == "A-B- C"
    assert df.select(P.weighted_value(F.lit(1), F.lit("0.5"))).first()[0] == 0.5
    assert df.select(P.row_sum([F.lit(1), F.lit(None), F.lit(2.5)])).first()[0] == 3.5


def test_hot_key_split_join_equals_plain_join(spark):
    from tablewright.operators.relational import hot_keys, left_join_splitting_hot_keys

    # One key holds most rows; NULL keys on both sides must still match.
    left = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (None, 1), (3, 2)], "k long, x int")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "rk long, y string")
    hot = hot_keys(left, "k", hot_share=0.5)
    assert hot == [1]
    got = left_join_splitting_hot_keys(left, right, "k", "rk", hot)
    want = left.join(right, left.k.eqNullSafe(right.rk), "left").drop("rk")
    assert bag(got) == bag(want)
