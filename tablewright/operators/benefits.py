"""Prevalence-weighted scoring of health-plan benefit masks.

A plan's mask says which chronic-condition positions it covers. Each
position maps to one or more conditions, and each county carries the share
of beneficiaries with each condition. For one county, plan and year:

    pos_i = (landscape rows) * (benefit rows with flag i set) * w_i(county)
    score = sum of pos_i

where ``w_i`` is the summed prevalence of the conditions mapped to ``i``.
Factoring the sum this way means the large tables are only aggregated and
joined once; the position-by-condition expansion happens on the small,
fixed-size prevalence table, which is then broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.masks import mask_normalize, mask_normalize_legacy, mask_set
from tablewright.operators.clean import q
from tablewright.operators.relational import broadcast_if_small

# Counties are a fixed, small set; their weights are broadcast up to this size.
MAX_BROADCAST_COUNTIES = 500_000


@dataclass(frozen=True)
class Program:
    """One benefit program: its mapping sheet, mask column, width and score name."""

    name: str
    sheet: str
    mask: str
    width: int
    score: str
    legacy_padding: bool = False

    def normalized(self, strict: bool = True) -> Column:
        col = q(self.mask)
        if self.legacy_padding:
            return mask_normalize_legacy(col, self.width, strict=strict, label=self.mask)
        return mask_normalize(col, self.width, strict=strict, label=self.mask)


SSBCI = Program("ssbci", "ssbci", "pbp_b19b_states_ehc_ssbci", 20, "No_of_chronic_states_ssbci")
UF = Program("uf", "uf", "pbp_b19b_states_ehc_uf", 14, "No_of_chronic_states_uf")
VBID = Program("vbid", "vbid", "pbp_b19b_states_ehc_vbd", 11, "No_of_chronic_states_vbid", legacy_padding=True)
PROGRAMS = {p.name: p for p in (SSBCI, UF, VBID)}


def plan_flag_totals(benefits: DataFrame, programs: Sequence[Program], strict: bool = True) -> DataFrame:
    """Per (bid_id, Year): row count and, per program, flag counts and pair summaries.

    Columns: ``bid_id, Year, n_rows`` then for each program ``p``:
    ``{p}_flags`` ARRAY<BIGINT> (rows with flag i set), ``{p}_group_sum``
    (sum of group ids over distinct (group, mask) pairs) and ``{p}_masks``
    (masks of those pairs concatenated in ascending (group, mask) order).
    One aggregation, so one shuffle on the plan key; the distinct pairs of a
    plan-year are few and merge map-side.
    """
    cols = [q("bid_id"), q("Year"), q("pbp_vbid_group_id").alias("g")]
    cols += [p.normalized(strict).alias(f"__m_{p.name}") for p in programs]
    b = benefits.select(*cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for p in programs:
        m = F.col(f"__m_{p.name}")
        aggs.append(F.array(*[F.sum(mask_set(m, i)) for i in range(1, p.width + 1)]).alias(f"{p.name}_flags"))
        aggs.append(F.array_sort(F.collect_set(F.struct(F.col("g"), m.alias("m")))).alias(f"__pairs_{p.name}"))
    out = b.groupBy("bid_id", "Year").agg(*aggs)
    sel = [F.col("bid_id"), F.col("Year"), F.col("n_rows")]
    for p in programs:
        pairs = F.col(f"__pairs_{p.name}")
        sel += [
            F.col(f"{p.name}_flags"),
            F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, x: acc + x["g"].cast("bigint")).alias(
                f"{p.name}_group_sum"
            ),
            F.array_join(F.transform(pairs, lambda x: x["m"]), "").alias(f"{p.name}_masks"),
        ]
    return out.select(*sel)


def position_conditions(names: DataFrame, positions: DataFrame) -> DataFrame:
    """(sheet, position INT, condition) for each mapping row, repeats kept.

    A row whose Index has no condition name contributes nothing.
    """
    pos = positions.select(
        q("sheet"),
        q("Index"),
        F.regexp_extract(q("pos_add_ben"), r"^pos_([0-9]+)$", 1).try_cast("int").alias("position"),
    ).where(F.col("position").isNotNull())
    nm = names.select(q("Index").alias("__idx"), q("CMS_data").alias("condition"))
    return pos.join(F.broadcast(nm), F.col("Index") == F.col("__idx"), "inner").select(
        "sheet", "position", "condition"
    )


def prevalence_long(prevalence: DataFrame) -> DataFrame:
    """One row per county row and condition column: State, County, condition, value."""
    conditions = [c for c in prevalence.columns if c not in ("State", "County")]
    return prevalence.unpivot(["State", "County"], [q(c) for c in conditions], "condition", "value")


def county_weights(prevalence: DataFrame, names: DataFrame, positions: DataFrame,
                   programs: Sequence[Program]) -> DataFrame:
    """Per prevalence row: ``State, County`` and ``{p}_weights`` ARRAY<DOUBLE> per program.

    Element i is the sum, over mapping rows of the program's sheet at
    position i (repeats included), of the county's value for the mapped
    condition; a NULL value, an unnamed Index or a condition without a column
    adds 0, and a position with no mapping row weighs 0.
    """
    long = prevalence_long(prevalence)
    mapping = position_conditions(names, positions).where(
        F.col("sheet").isin([p.sheet for p in programs])
    )
    joined = long.join(F.broadcast(mapping), "condition", "left")
    value = F.coalesce(F.col("value"), F.lit(0.0))
    aggs = []
    for p in programs:
        aggs.append(
            F.array(
                *[
                    F.sum(
                        F.when((F.col("sheet") == p.sheet) & (F.col("position") == i), value).otherwise(F.lit(0.0))
                    )
                    for i in range(1, p.width + 1)
                ]
            ).alias(f"{p.name}_weights")
        )
    return joined.groupBy("State", "County").agg(*aggs)


def top_conditions(prevalence: DataFrame) -> DataFrame:
    """``State, County, condition, prevalence``: the condition with the highest value in each row, all of them at a tie.

    A row without values has none.
    """
    conditions = [c for c in prevalence.columns if c not in ("State", "County")]
    highest = F.array_max(F.array(*[q(c) for c in conditions]))
    named = F.array(*[F.struct(F.lit(c).alias("condition"), q(c).alias("prevalence")) for c in conditions])
    top = F.filter(named, lambda c: c["prevalence"] == F.col("__highest"))
    return prevalence.withColumn("__highest", highest).select("State", "County", F.explode(top).alias("__top")).select(
        "State", "County", "__top.condition", "__top.prevalence")


def covered_conditions(benefits: DataFrame, names: DataFrame, positions: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """``bid_id, conditions``: what any benefit row of a plan covers in any of the programs.

    A position covers every condition that its program's sheet maps it to.
    """
    set_positions = [
        F.when(mask_set(p.normalized(), i) == 1, F.struct(F.lit(p.sheet).alias("sheet"), F.lit(i).alias("position")))
        for p in programs for i in range(1, p.width + 1)
    ]
    flags = benefits.select("bid_id", F.explode(F.array_compact(F.array(*set_positions))).alias("flag")).select("bid_id", "flag.*").distinct()
    mapped = flags.join(F.broadcast(position_conditions(names, positions)), ["sheet", "position"])
    return mapped.groupBy("bid_id").agg(F.collect_set("condition").alias("conditions"))


def benefit_scores(landscape: DataFrame, benefits: DataFrame, prevalence: DataFrame, names: DataFrame,
                   positions: DataFrame, programs: Sequence[Program], year: int | None = None,
                   strict: bool = True) -> DataFrame:
    """Scores for every distinct (State, County, bid_id, Year) of the landscape.

    ``year`` restricts the landscape to one year; otherwise every year is
    scored against benefit rows of the same year. Columns: ``State, County,
    bid_id, Year, n_land`` then per program ``{p}_group_sum`` (BIGINT),
    ``{p}_masks``, ``{p}_pos`` ARRAY<DOUBLE> and ``{p}_score``.
    """
    land = landscape if year is None else landscape.where(q("Year") == F.lit(year))
    # Partitioning by (plan, year) serves both the count of repeated rows and
    # the join to the plan totals, so the landscape is shuffled once.
    land = (
        land.repartition(q("key_segment1"), q("Year"))
        .groupBy(q("State"), q("County"), q("key_segment1").alias("bid_id"), q("Year"))
        .agg(F.count(F.lit(1)).alias("n_land"))
    )
    bens = benefits if year is None else benefits.where(q("Year") == F.lit(year))
    totals = plan_flag_totals(bens, programs, strict=strict)
    weights = county_weights(prevalence.dropDuplicates(["State", "County"]), names, positions, programs)
    weights = broadcast_if_small(weights, MAX_BROADCAST_COUNTIES)
    joined = land.join(totals, ["bid_id", "Year"], "left").join(weights, ["State", "County"], "left")
    out = [F.col("State"), F.col("County"), F.col("bid_id"), F.col("Year"), F.col("n_land")]
    for p in programs:
        flags = F.col(f"{p.name}_flags")
        w = F.col(f"{p.name}_weights")
        pos = [
            F.coalesce(F.col("n_land") * flags[i] * w[i], F.lit(0.0)).alias(f"pos_{i + 1}")
            for i in range(p.width)
        ]
        total = pos[0]
        for c in pos[1:]:
            total = total + c
        out += [
            F.coalesce(F.col(f"{p.name}_group_sum"), F.lit(0).cast("bigint")).alias(f"{p.name}_group_sum"),
            F.coalesce(F.col(f"{p.name}_masks"), F.lit("0")).alias(f"{p.name}_masks"),
            F.array(*pos).alias(f"{p.name}_pos"),
        ]
    scored = joined.select(*out)
    return scored.select(
        "*", *[F.aggregate(F.col(f"{p.name}_pos"), F.lit(0.0), lambda a, x: a + x).alias(f"{p.name}_score")
               for p in programs]
    )


def program_table(scores: DataFrame, program: Program) -> DataFrame:
    """The published layout of one program's scores."""
    pos = F.col(f"{program.name}_pos")
    return scores.select(
        "State",
        "County",
        "bid_id",
        "Year",
        F.col(f"{program.name}_group_sum").alias("pbp_vbid_group_id"),
        F.col(f"{program.name}_masks").alias(program.mask),
        *[pos[i].alias(f"pos_{i + 1}") for i in range(program.width)],
        F.col(f"{program.name}_score").alias(program.score),
    )
