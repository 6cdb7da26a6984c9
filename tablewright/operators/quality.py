"""Data-quality checks. Each returns a report DataFrame; empty means pass.

Reports are lazy. A job that gates on several checks counts them together
with :func:`check_counts`, one action for all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.clean import q
from tablewright.operators.relational import anti_join, count_distinct_having, duplicate_key_rows, group_sum, semi_join


def check_not_empty(df: DataFrame) -> DataFrame:
    """One row with ``failures`` = 1 when ``df`` has no rows, else 0."""
    return df.agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("failures")
    )


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each occurrence of a repeated key (NULL equals NULL), key columns only."""
    return duplicate_key_rows(df, keys).select(*[q(k) for k in keys])


def check_null_key(df: DataFrame, col: str, by: Sequence[str], measure: str) -> DataFrame:
    """Measure total of rows whose ``col`` is NULL, by ``by`` (NULL groups kept)."""
    return group_sum(df.where(q(col).isNull()), by, measure, null_as_zero=True)


def check_one_to_many(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys carrying more than one distinct non-NULL value: ``key, count``."""
    return count_distinct_having(df, key, value, above=1)


def check_many_to_one(df: DataFrame, key: str, value: str) -> DataFrame:
    """Values shared by more than one distinct key: ``value, count``."""
    return count_distinct_having(df, value, key, above=1)


def report_flagged(df: DataFrame, flagged: DataFrame, key: str, by: Sequence[str], measure: str,
                   null_safe: bool = False) -> DataFrame:
    """Measure totals by ``by`` for rows whose ``key`` is among ``flagged[key]``."""
    return group_sum(semi_join(df, flagged, key, null_safe=null_safe), by, measure, null_as_zero=True)


def check_unmapped_codes(df: DataFrame, mapping: DataFrame, key: str, mapping_key: str,
                         by: Sequence[str], measure: str) -> DataFrame:
    """Measure totals by ``by`` for non-NULL codes that the mapping lacks."""
    present = df.where(q(key).isNotNull())
    return group_sum(anti_join(present, mapping, key, mapping_key), by, measure, null_as_zero=True)


def check_join_cardinality(df: DataFrame, mapping: DataFrame, key: str, mapping_key: str) -> DataFrame:
    """Row counts of ``df`` before and after a left join to ``mapping`` (NULL matches NULL).

    The after-count is computed without materializing the join: each row
    contributes the number of mapping rows sharing its key, or 1 when none
    do. One row: ``rows_before, rows_after, passed``.
    """
    per_key = mapping.groupBy(q(mapping_key).alias("__k")).agg(F.count(F.lit(1)).alias("__m"))
    joined = df.select(q(key).alias("__key")).join(per_key, F.col("__key").eqNullSafe(F.col("__k")), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(F.coalesce(F.col("__m"), F.lit(1))), F.lit(0)).cast("bigint").alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") == F.col("rows_after")).alias("passed"))


def check_enriched_not_null(df: DataFrame, col: str) -> DataFrame:
    """Whole rows left with a NULL ``col`` after enrichment."""
    return df.where(q(col).isNull())


def report_exceptions(df: DataFrame, marker: str, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL ``marker``, projected to ``cols``, not deduplicated."""
    return df.where(q(marker).isNull()).select(*[q(c) for c in cols])


def check_primary_key(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Rows whose key has a NULL part or occurs in two or more rows."""
    # Counts are filtered first, so that only keys in violation meet the rows.
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`__p_{k}`").isNull()
    counts = df.groupBy(*[q(k).alias(f"__p_{k}") for k in keys]).agg(F.count(F.lit(1)).alias(count_col)).where(
        any_null | (F.col(count_col) > 1))
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).eqNullSafe(F.col(f"`__p_{k}`"))
    return df.join(counts, cond, "inner").drop(*[f"__p_{k}" for k in keys])


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row; a NULL key is allowed."""
    return anti_join(child.where(q(child_key).isNotNull()), parent, child_key, parent_key)


@dataclass(frozen=True)
class ColumnRule:
    """A declared column constraint: maximum text length and/or NOT NULL."""

    column: str
    max_length: int | None = None
    not_null: bool = False


def check_column_constraints(df: DataFrame, rules: Sequence[ColumnRule], carry: Sequence[str] = ()) -> DataFrame:
    """One row per (row, violated rule): ``carry`` columns, ``column, rule, value, length``.

    Lengths count characters. All rules are tested in one projection and the
    violations exploded, so the table is read once.
    """
    tests = []
    for r in rules:
        c = q(r.column)
        text = c.cast("string")
        if r.max_length is not None:
            tests.append(
                F.when(
                    F.char_length(text) > r.max_length,
                    F.struct(F.lit(r.column).alias("column"), F.lit("length").alias("rule"),
                             text.alias("value"), F.char_length(text).cast("int").alias("length")),
                )
            )
        if r.not_null:
            tests.append(
                F.when(
                    c.isNull(),
                    F.struct(F.lit(r.column).alias("column"), F.lit("not_null").alias("rule"),
                             F.lit(None).cast("string").alias("value"), F.lit(None).cast("int").alias("length")),
                )
            )
    found = F.filter(F.array(*tests), lambda x: x.isNotNull())
    return (
        df.select(*[q(c) for c in carry], F.explode(found).alias("__v"))
        .select(*[q(c) for c in carry], "__v.column", "__v.rule", "__v.value", "__v.length")
    )


def check_counts(checks: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several reports in one Spark action."""
    names = list(checks)
    if not names:
        return {}
    parts = [checks[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("check"), "n") for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["check"]: int(r["n"]) for r in union.collect()}


# How a failing check affects a run: stop it, hold it for review, or only report.
GATE_ACTIONS = ("stop", "hold", "report")


def quality_gate(reports: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per check (``check, failures, action, passed``) plus a ``gate`` row.

    ``reports`` maps a check name to (report, action). The gate row counts
    the failing 'hold' checks. Counting is lazy; collecting the result runs
    every check in one job.
    """
    parts = []
    for name, (report, action) in reports.items():
        if action not in GATE_ACTIONS:
            raise ValueError(f"unknown action {action!r}")
        parts.append(report.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check"), "failures", F.lit(action).alias("action")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    gate = union.agg(
        F.count_if((F.col("action") == "hold") & (F.col("failures") > 0)).cast("bigint").alias("failures")
    ).select(F.lit("gate").alias("check"), "failures", F.lit("hold").alias("action"))
    return union.unionByName(gate).withColumn("passed", F.col("failures") == 0)
