"""Hand-worked mask and scoring cases, and laws of the benefit operators."""

import pytest
from pyspark.sql import functions as F

from tablewright.functions.masks import mask_flags, mask_normalize, mask_normalize_legacy
from tablewright.operators.benefits import Program, benefit_scores, program_table
from tablewright.operators.relational import top_rank_per_group

CASES_14 = [
    (None, "00000000000000", []),
    ("101", "00000000000101", [12, 14]),
    ("121", "00000000000121", [12, 14]),
    ("100000000000001", "100000000000001", [1]),
    ("101.0", "00000000000101", [12, 14]),
    ("0.0", "00000000000000", []),
]


@pytest.mark.parametrize("raw,normalized,positions", CASES_14)
def test_mask_normalize_width_14(spark, raw, normalized, positions):
    df = spark.createDataFrame([(raw,)], "m string")
    row = df.select(mask_normalize(F.col("m"), 14).alias("n")).select("n", mask_flags(F.col("n"), 14).alias("f")).first()
    assert row["n"] == normalized
    assert [i + 1 for i, v in enumerate(row["f"]) if v == 1] == positions
    if raw == "121":
        assert row["f"][12] is None


def test_twenty_digit_mask_is_kept_exactly(spark):
    df = spark.createDataFrame([("11111111111111111111",)], "m string")
    assert df.select(mask_normalize(F.col("m"), 20)).first()[0] == "1" * 20


@pytest.mark.parametrize("raw,expected", [("101", "00000001010"), ("10000000001", "10000000001"),
                                          ("01000000001", "10000000010"), (None, "00000000000")])
def test_legacy_padding(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "m string")
    assert df.select(mask_normalize_legacy(F.col("m"), 11)).first()[0] == expected


def test_normalizing_twice_changes_nothing(spark, sf_dir):
    from tablewright.sources.tables import read_table

    b = read_table(spark, sf_dir, "plan_benefits")
    once = b.select(mask_normalize(F.col("pbp_b19b_states_ehc_ssbci"), 20).alias("m"))
    twice = once.select(mask_normalize(F.col("m"), 20).alias("m2"), "m")
    assert twice.where(F.col("m") != F.col("m2")).count() == 0


@pytest.mark.parametrize("bad", ["12a", " 101", "1.5", "", "-1", "1.0.0"])
def test_invalid_mask_stops_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "m string")
    with pytest.raises(Exception, match="invalid mask"):
        df.select(mask_normalize(F.col("m"), 20, strict=True)).collect()


def test_toy_score_width_3(spark):
    # Small landscape, benefit and prevalence rows made up for the test.
    land = spark.createDataFrame(
        [("TX", "A", "H1", 2024), ("TX", "B", "H1", 2024), ("TX", "A", "H2", 2024)],
        "State string, County string, key_segment1 string, Year int",
    )
    bens = spark.createDataFrame(
        [("H1", 2024, 1, "101"), ("H1", 2024, 2, "1"), ("H2", 2023, 1, "111")],
        "bid_id string, Year int, pbp_vbid_group_id int, m string",
    )
    names = spark.createDataFrame([(1, "x"), (2, "y")], "Index int, CMS_data string")
    positions = spark.createDataFrame(
        [("toy", 1, "pos_1"), ("toy", 2, "pos_2"), ("toy", 1, "pos_3"), ("toy", 2, "pos_3")],
        "sheet string, Index int, pos_add_ben string",
    )
    prev = spark.createDataFrame([("TX", "A", 0.25, 0.125)], "State string, County string, x double, y double")
    toy = Program("toy", "toy", "m", 3, "score")
    out = program_table(benefit_scores(land, bens, prev, names, positions, [toy], year=2024), toy)
    rows = {(r["County"], r["bid_id"]): r for r in out.collect()}
    a1 = rows[("A", "H1")]
    assert (a1["pbp_vbid_group_id"], a1["m"]) == (3, "101001")
    assert (a1["pos_1"], a1["pos_2"], a1["pos_3"], a1["score"]) == (0.25, 0.0, 0.75, 1.0)
    a2 = rows[("A", "H2")]
    assert (a2["pbp_vbid_group_id"], a2["m"], a2["score"]) == (0, "0", 0.0)
    b1 = rows[("B", "H1")]
    assert (b1["pbp_vbid_group_id"], b1["m"], b1["score"]) == (3, "101001", 0.0)


def test_salted_top_rank_equals_plain_rank(spark):
    # A hot group of 600 rows with many ties, plus small groups.
    rows = [("hot", f"p{i}", float(i % 7)) for i in range(600)] + [("g1", "a", 1.0), ("g1", "b", 1.0), ("g2", "c", 2.0)]
    df = spark.createDataFrame(rows, "g string, p string, s double")
    got = top_rank_per_group(df, ["g"], "s", 3, tie_break_cols=["p"], salt_buckets=8)
    from pyspark.sql import Window

    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("s").desc())).cast("int")).where(
        "rank <= 3"
    )
    key = lambda r: (r["g"], r["p"], r["s"], r["rank"])
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))
