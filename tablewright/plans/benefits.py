"""Benefit-scoring jobs over the plan, landscape and prevalence tables.

Every job takes the folder holding the input tables. Jobs that publish a
table also take an output folder, defaulting to a fresh folder under the
session's shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.masks import VALID_MASK_PATTERN, mask_flags
from tablewright.functions.text import strip_unicode
from tablewright.operators.benefits import SSBCI, UF, VBID, Program, benefit_scores, county_weights, covered_conditions, top_conditions
from tablewright.operators.benefits import plan_flag_totals as _plan_flag_totals
from tablewright.operators.benefits import prevalence_long as _prevalence_long
from tablewright.operators.benefits import program_table
from tablewright.operators.clean import fill_nulls, q
from tablewright.operators.relational import duplicate_key_rows, top_rank_per_group
from tablewright.operators.schema import ENROLLMENT_TRENDS, conform_table
from tablewright.session import fresh_folder
from tablewright.sources.csv import retype_via_csv, scan_csv, sink_csv
from tablewright.sources.tables import MASK_COLUMNS, read_prevalence, read_table

SCORE_YEAR = 2024


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "plan_landscape"),
        read_table(spark, tables_dir, "plan_benefits"),
        read_prevalence(spark, tables_dir),
        read_table(spark, tables_dir, "condition_names"),
        read_table(spark, tables_dir, "condition_positions"),
    )


def score_schema(program: Program) -> T.StructType:
    fields = [
        T.StructField("State", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("bid_id", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("pbp_vbid_group_id", T.LongType()),
        T.StructField(program.mask, T.StringType()),
        *[T.StructField(f"pos_{i}", T.DoubleType()) for i in range(1, program.width + 1)],
        T.StructField(program.score, T.DoubleType()),
    ]
    return T.StructType(fields)


def score_program(spark: SparkSession, tables_dir: str, program: Program, year: int | None = SCORE_YEAR) -> DataFrame:
    """One program's scored table (not yet written)."""
    land, bens, prev, names, positions = _inputs(spark, tables_dir)
    scores = benefit_scores(land, bens, prev, names, positions, [program], year=year)
    return program_table(scores, program)


def publish_scores(spark: SparkSession, scored: DataFrame, program: Program, out_dir: str | None,
                   label: str) -> DataFrame:
    """Write a scored table as headed text and return it as read back."""
    path = out_dir or fresh_folder(spark, label)
    sink_csv(scored, path)
    return scan_csv(spark, path, schema=score_schema(program), keep_empty_strings=True)


def benefit_score_ssbci(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prevalence-weighted score per county, plan and year from the 20-position mask."""
    return publish_scores(spark, score_program(spark, tables_dir, SSBCI), SSBCI, out_dir, "benefit_score_ssbci")


def benefit_score_uf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prevalence-weighted score per county, plan and year from the 14-position mask."""
    return publish_scores(spark, score_program(spark, tables_dir, UF), UF, out_dir, "benefit_score_uf")


def benefit_score_vbid(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prevalence-weighted score from the 11-position value-based mask, legacy padding."""
    return publish_scores(spark, score_program(spark, tables_dir, VBID), VBID, out_dir, "benefit_score_vbid")


def benefit_score_multi_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-position score for every landscape year at once.

    Each landscape year joins benefit rows of the same year only; the year
    is part of the join key, so all years run in one plan.
    """
    return score_program(spark, tables_dir, SSBCI, year=None)


def benefit_score_all_programs(spark: SparkSession, tables_dir: str, year: int = SCORE_YEAR) -> DataFrame:
    """The three program scores of each landscape plan and county side by side.

    All three programs come out of one aggregation of the benefit table and
    one join chain.
    """
    land, bens, prev, names, positions = _inputs(spark, tables_dir)
    programs = [SSBCI, UF, VBID]
    scores = benefit_scores(land, bens, prev, names, positions, programs, year=year)
    cols = [F.col(f"{p.name}_score") for p in programs]
    return scores.select(
        "State",
        "County",
        "bid_id",
        *[c.alias(p.score) for c, p in zip(cols, programs)],
        (cols[0] + cols[1] + cols[2]).alias("total_score"),
    )


def top_plans_per_county(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The plans with the best 2024 scores in each county (ties share a rank).

    Only positive scores qualify; a score of 0 can never outrank a positive
    one, so filtering first leaves every rank unchanged.
    """
    scored = score_program(spark, tables_dir, SSBCI)
    positive = scored.select(
        "State", "County", "bid_id", F.col(SSBCI.score).alias("score")
    ).where(F.col("score") > 0)
    ranked = top_rank_per_group(positive, ["State", "County"], "score", k, tie_break_cols=["bid_id"])
    return ranked.select("State", "County", "bid_id", "score", "rank")


def county_position_weights(spark: SparkSession, tables_dir: str, program: Program = SSBCI) -> DataFrame:
    """Per county and position, the summed prevalence of the mapped conditions."""
    prev = read_prevalence(spark, tables_dir)
    names = read_table(spark, tables_dir, "condition_names")
    positions = read_table(spark, tables_dir, "condition_positions")
    w = county_weights(prev, names, positions, [program])
    return w.select("State", "County", F.posexplode(f"{program.name}_weights").alias("p", "weight")).select(
        "State", "County", (F.col("p") + 1).cast("int").alias("position"), "weight"
    )


def plan_flag_totals(spark: SparkSession, tables_dir: str, program: Program = SSBCI) -> DataFrame:
    """Per plan and year: benefit rows, rows setting each position, group and mask summary."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    t = _plan_flag_totals(bens, [program])
    return t.select(
        "bid_id",
        "Year",
        "n_rows",
        F.col(f"{program.name}_flags").alias("flag_counts"),
        F.col(f"{program.name}_group_sum").alias("group_id_sum"),
        F.col(f"{program.name}_masks").alias("masks"),
    )


def prevalence_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County prevalence as one row per county and condition, NULLs kept."""
    return _prevalence_long(read_prevalence(spark, tables_dir))


def counties_without_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landscape counties with no prevalence row of exactly equal State and County."""
    land = read_table(spark, tables_dir, "plan_landscape")
    prev = read_prevalence(spark, tables_dir).select("State", "County")
    counts = land.groupBy("State", "County").agg(
        F.count(F.lit(1)).alias("landscape_rows"),
        F.count_distinct("key_segment1").alias("plans"),
    )
    return counts.join(prev, ["State", "County"], "left_anti")


def mask_normalize_ssbci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benefit row's 20-position mask in canonical form; stops on invalid text."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    return bens.select(
        "bid_id", "Year", "pbp_vbid_group_id", q(SSBCI.mask).alias("raw"), SSBCI.normalized(strict=True).alias("mask")
    )


def _decode(spark: SparkSession, tables_dir: str, program: Program) -> DataFrame:
    bens = read_table(spark, tables_dir, "plan_benefits")
    return bens.select("bid_id", "Year", "pbp_vbid_group_id", program.normalized(strict=False).alias("mask")).select(
        "*", mask_flags(F.col("mask"), program.width).alias("flags")
    )


def mask_decode_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each benefit row's 14-position mask into position flags."""
    return _decode(spark, tables_dir, UF)


def mask_decode_vbid_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each benefit row's 11-position mask with the legacy padding rule."""
    return _decode(spark, tables_dir, VBID)


def mask_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each normalized 20-position mask, most frequent first."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    return (
        bens.select(SSBCI.normalized(strict=True).alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("mask").asc())
    )


def mask_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefit rows whose mask text is neither NULL nor digits with an optional '.0'."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    long = bens.unpivot(
        ["bid_id", "Year", "pbp_vbid_group_id"], list(MASK_COLUMNS), "column", "value"
    )
    return long.where(F.col("value").isNotNull() & ~F.col("value").rlike(VALID_MASK_PATTERN))


def landscape_plans_without_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landscape plan-years with no benefit record for that plan and year."""
    land = read_table(spark, tables_dir, "plan_landscape")
    bens = read_table(spark, tables_dir, "plan_benefits").select(
        F.col("bid_id").alias("key_segment1"), "Year"
    )
    counts = land.groupBy("key_segment1", "Year").agg(
        F.count_distinct("State", "County").alias("counties"),
        F.count(F.lit(1)).alias("landscape_rows"),
    )
    return counts.join(bens, ["key_segment1", "Year"], "left_anti")


def benefit_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benefit rows whose (plan, year, group) occurs more than once, with the count."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    return duplicate_key_rows(bens, ["bid_id", "Year", "pbp_vbid_group_id"], count_col="occurrences")


def retype_masks_via_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round-trip benefit rows through headed text, inferring types but keeping masks as text."""
    bens = read_table(spark, tables_dir, "plan_benefits")
    path = out_dir or fresh_folder(spark, "retype_masks_via_csv")
    return retype_via_csv(bens, path, text_columns=MASK_COLUMNS)



def county_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: plans offered in 2024, plans with a positive score, best and mean score.

    Built on the factored 20-position scores; one aggregation by county, with
    partial aggregation absorbing the hot county.
    """
    scored = score_program(spark, tables_dir, SSBCI).select("State", "County", "bid_id", F.col(SSBCI.score).alias("s"))
    return scored.groupBy("State", "County").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.col("s") > 0).alias("plans_scoring"),
        F.max("s").alias("best_score"),
        F.avg("s").alias("mean_score"),
    )


def plan_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan, county and landscape year: the 20-position score and its change since the previous year.

    Built on the all-years scores; the window runs per (State, County, plan)
    over at most one row per year. ``previous_year`` is the latest earlier
    landscape year in which the plan was offered in the county.
    """
    scored = score_program(spark, tables_dir, SSBCI, year=None).select(
        "State", "County", "bid_id", "Year", F.col(SSBCI.score).alias("score")
    )
    w = Window.partitionBy("State", "County", "bid_id").orderBy("Year")
    return scored.select(
        "State", "County", "bid_id", "Year", "score",
        F.lag("Year").over(w).alias("previous_year"),
        F.lag("score").over(w).alias("previous_score"),
    ).withColumn("change", F.col("score") - F.col("previous_score"))


def coverage_gaps(landscape: DataFrame, benefits: DataFrame, prevalence: DataFrame, names: DataFrame,
                  positions: DataFrame) -> DataFrame:
    """Counties and top conditions that no offered plan covers, from one year's landscape and benefits.

    Conditions that share a county's highest prevalence count each. A plan covers
    a condition if any of its programs does; a county without plans is a gap.
    """
    covered = covered_conditions(benefits, names, positions, [SSBCI, UF, VBID])
    offered = landscape.select("State", "County", F.col("key_segment1").alias("bid_id")).distinct()
    top = top_conditions(prevalence).distinct()
    plans = offered.join(covered, "bid_id", "left").join(top, ["State", "County"]).groupBy("State", "County", "condition").agg(
        F.count(F.lit(1)).alias("plans"), F.count_if(F.array_contains("conditions", F.col("condition"))).alias("covering"))
    return top.join(plans, ["State", "County", "condition"], "left").where(F.coalesce("covering", F.lit(0)) == 0).select(
        "State", "County", "condition", "prevalence", F.coalesce("plans", F.lit(0)).cast("bigint").alias("plans"))


def plan_coverage_gaps(spark: SparkSession, tables_dir: str, year: int = SCORE_YEAR) -> DataFrame:
    """Counties where no plan offered in the year covers the county's most prevalent condition."""
    land, bens, *conditions = _inputs(spark, tables_dir)
    return coverage_gaps(land.where(F.col("Year") == year), bens.where(F.col("Year") == year), *conditions)


def latest_enrollment(conformed: DataFrame) -> DataFrame:
    """Per plan, county and year: the latest month, its highest enrollment and its first parent organization.

    Only months written as YYYY-MM count. Repeated rows never add up.
    """
    keys = ["Key_Cp_Id", "State", "County", "Year"]
    monthly = conformed.where(F.col("Month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")).groupBy(*keys, "Month").agg(
        F.max("enrollments").alias("enrollments"), F.min("Parent_Organization").alias("Parent_Organization"))
    latest = monthly.groupBy(*keys).agg(F.max_by(F.struct("Month", "enrollments", "Parent_Organization"), "Month").alias("last"))
    return latest.select(*keys, F.to_date(F.concat("last.Month", F.lit("-01"))).alias("latest_month"), "last.enrollments",
                         "last.Parent_Organization")


def plan_model_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table that plan models train on: three benefit scores and the latest enrollment per plan, county and year.

    Missing numbers become 0 and missing texts '0'; the month stays NULL where a plan has no enrollment.
    """
    programs = [SSBCI, UF, VBID]
    scores = benefit_scores(*_inputs(spark, tables_dir), programs).select(
        "State", "County", "bid_id", "Year", *[F.col(f"{p.name}_score").alias(p.score) for p in programs])
    latest = latest_enrollment(conform_table(read_table(spark, tables_dir, "enrollment_trends"), ENROLLMENT_TRENDS))
    # A plan id is the enrollment key and a segment: H1234_020_0.
    keyed = scores.withColumn("Key_Cp_Id", F.regexp_replace("bid_id", r"_[^_]*\z", ""))
    table = fill_nulls(keyed.join(latest, ["Key_Cp_Id", "State", "County", "Year"], "left").select(
        *scores.columns, "latest_month", "enrollments", "Parent_Organization"))
    path = out_dir or fresh_folder(spark, "plan_model_table")
    table.write.mode("errorifexists").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def service_area_changes(landscape: DataFrame) -> DataFrame:
    """Counties that each plan entered or left between neighbouring years, for all years in one pass.

    Every offer counts for its own year and as the year before of the next one.
    Years without the year before in the table have no changes.
    """
    offers = landscape.select(strip_unicode(q("State")).alias("State"), strip_unicode(q("County")).alias("County"), "key_segment1", "Year")
    # A handful of years, whatever the size of the table.
    years = offers.select("Year").distinct()
    compared = years.join(years.select((F.col("Year") + 1).alias("Year")), "Year")
    sides = offers.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("earlier")).select(
        "State", "County", "key_segment1", (F.col("Year") + F.col("earlier")).alias("Year"), "earlier")
    # Dealt out by plan and year once, for the counties and for the plan as a whole.
    dealt = sides.join(F.broadcast(compared), "Year").repartition("key_segment1", "Year")
    counties = dealt.groupBy("State", "County", "key_segment1", "Year").agg(
        F.min("earlier").alias("first"), F.max("earlier").alias("last"))
    plan = Window.partitionBy("key_segment1", "Year")
    return counties.withColumn("whole_plan", F.min("first").over(plan) == F.max("last").over(plan)).where("first = last").select(
        "State", "County", "key_segment1", "Year", F.when(F.col("first") == 0, "entered").otherwise("left").alias("change"), "whole_plan")


def plan_service_area_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties that each plan entered or left from one landscape year to the next."""
    return service_area_changes(read_table(spark, tables_dir, "plan_landscape"))
