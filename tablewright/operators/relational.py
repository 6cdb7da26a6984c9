"""Joins, aggregations, reshaping, windows, sorts and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.clean import q

# Row-count ceiling under which a mapping table is shipped whole to every
# executor instead of being shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` only after checking its row count.

    Above the limit the hint is left off and Spark (with adaptive execution)
    picks a shuffle join instead.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def key_for_values(rows: DataFrame, cols: Sequence[str], key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with one short ``key`` in place of ``cols``, and the values that each key stands for.

    For long texts that many rows share: a shuffle of the short rows moves no
    text, and joining the values back moves each combination once. NULL and the
    empty text have different keys. The key is half of a SHA-256 digest, so
    different values do not share one. The short rows are dealt out by key:
    grouping them by it and more columns, and joining the values, moves them no
    further. ``rows`` are computed twice.
    """
    texts = [q(c).cast("string") for c in cols]
    # All lengths come first (-1 for NULL), so that no two combinations read the same.
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(t), F.lit(-1)).cast("string") for t in texts])
    digest = F.unhex(F.substring(F.sha2(F.concat_ws(":", lengths, F.concat_ws("", *texts)), 256), 1, 32))
    # A key is never NULL; saying so spares a test of every row that would work it out again.
    keyed = rows.withColumn(key, F.coalesce(digest, F.lit(b"")))
    short = keyed.select(key, *[q(c) for c in rows.columns if c not in cols]).repartition(key)
    return short, keyed.select(key, *[q(c) for c in cols]).distinct()


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on a composite key where NULL matches NULL; keys appear once."""
    r = right.select(*[q(k).alias(f"__r_{k}") for k in keys], *[q(c) for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).eqNullSafe(F.col(f"`__r_{k}`"))
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def lookup_join(df: DataFrame, mapping: DataFrame, key: str, mapping_key: str | None = None,
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join to a small mapping on one key (NULL matches NULL).

    The mapping is broadcast when its checked size allows; its key column is
    dropped from the result.
    """
    mk = mapping_key or key
    m = mapping.withColumnRenamed(mk, "__map_key")
    m = broadcast_if_small(m, max_rows)
    return df.join(m, q(key).eqNullSafe(F.col("__map_key")), "left").drop("__map_key")


def inner_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str]) -> DataFrame:
    """Inner join on differently named keys, keeping both sets of columns."""
    cond = F.lit(True)
    for lk, rk in zip(left_on, right_on):
        cond = cond & (left[f"`{lk}`"] == right[f"`{rk}`"])
    return left.join(right, cond, "inner")


def semi_join(df: DataFrame, keys_df: DataFrame, key: str, keys_key: str | None = None,
              null_safe: bool = False) -> DataFrame:
    """Rows whose key occurs in another table."""
    kk = keys_key or key
    k = keys_df.select(q(kk).alias("__k"))
    cond = q(key).eqNullSafe(F.col("__k")) if null_safe else (q(key) == F.col("__k"))
    return df.join(k, cond, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: str, keys_key: str | None = None,
              null_safe: bool = False) -> DataFrame:
    """Rows whose key is absent from another table (a NULL key never matches
    unless ``null_safe``)."""
    kk = keys_key or key
    k = keys_df.select(q(kk).alias("__k"))
    cond = q(key).eqNullSafe(F.col("__k")) if null_safe else (q(key) == F.col("__k"))
    return df.join(k, cond, "left_anti")


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, drop_null_keys: bool = False,
              null_as_zero: bool = False) -> DataFrame:
    """Sum a measure by keys.

    ``drop_null_keys`` drops rows with a NULL in any key first, as
    spreadsheet-style grouping does. ``null_as_zero`` makes the sum count a
    NULL as 0 (so a group of NULLs sums to 0 rather than NULL).
    """
    src = df.dropna(how="any", subset=list(keys)) if drop_null_keys else df
    m = F.coalesce(q(measure), F.lit(0)) if null_as_zero else q(measure)
    return src.groupBy(*[q(k) for k in keys]).agg(F.sum(m).alias(measure))


def group_sum_all_except(df: DataFrame, measure: str, drop_null_keys: bool = True) -> DataFrame:
    """Group by every other column, in name order, and sum the measure."""
    keys = sorted(c for c in df.columns if c != measure)
    return group_sum(df, keys, measure, drop_null_keys=drop_null_keys, null_as_zero=True)


def group_sum_all(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key numeric column and concatenate every text column.

    Text is concatenated in ascending order of the value, so the result does
    not depend on partitioning.
    """
    aggs = []
    for f in df.schema.fields:
        if f.name in keys:
            continue
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.array_join(F.array_sort(F.collect_list(q(f.name))), "").alias(f.name))
        else:
            aggs.append(F.sum(q(f.name)).alias(f.name))
    return df.groupBy(*[q(k) for k in keys]).agg(*aggs)


def count_distinct_having(df: DataFrame, key: str, col: str, above: int = 1) -> DataFrame:
    """Exact distinct count of ``col`` per ``key``, keeping counts above ``above``.

    A NULL ``col`` is not counted; a NULL ``key`` forms its own group.
    """
    return (
        df.groupBy(q(key))
        .agg(F.count_distinct(q(col)).alias("count"))
        .where(F.col("count") > above)
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each non-NULL value, largest first, ties by value."""
    return (
        df.where(q(col).isNotNull())
        .groupBy(q(col))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), q(col).asc())
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Unique values of a column, NULL included."""
    return df.select(q(col)).distinct()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows (NULL equals NULL)."""
    return df.dropDuplicates()


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type, NULL count and table row count.

    Everything comes from a single aggregation pass.
    """
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(q(f.name).isNull()).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("type"),
                    F.col(f"__n{i}").alias("nulls"),
                )
                for i, f in enumerate(fields)
            ]
        )
    ).alias("p")
    return agg.select(stack, F.col("__rows").alias("rows")).select(
        "p.column", "p.type", "p.nulls", "rows"
    )


def unpivot_columns(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                    variable: str = "variable", value: str = "value") -> DataFrame:
    """Turn the listed columns into (variable, value) rows, NULLs kept."""
    return df.unpivot([q(i) for i in ids], [q(v) for v in values], variable, value)


def unpivot_rest(df: DataFrame, ids: Sequence[str], variable: str = "variable", value: str = "value",
                 cast_to: str | None = None) -> DataFrame:
    """Turn every non-id column into (variable, value) rows, NULLs kept.

    Mixed types cannot share one value column, so ``cast_to`` casts them first.
    """
    rest = [c for c in df.columns if c not in ids]
    src = df if cast_to is None else df.select(
        *[q(i) for i in ids], *[q(c).cast(cast_to).alias(c) for c in rest]
    )
    return unpivot_columns(src, ids, rest, variable, value)


def pivot_sum(df: DataFrame, index: Sequence[str], column: str, value: str, labels: Sequence[str],
              fill: float | None = 0.0) -> DataFrame:
    """Rows to columns by sum over explicit labels, in the given label order.

    A label with no rows still becomes a column (filled with ``fill``).
    """
    out = df.groupBy(*[q(i) for i in index]).pivot(column, list(labels)).agg(F.sum(q(value)))
    if fill is not None:
        out = out.fillna(fill, subset=list(labels))
    return out


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Every row whose key occurs in two or more rows; NULL equals NULL.

    Counts come from an aggregate joined back, which keeps partial
    aggregation and never gathers a whole key group into one window frame.
    """
    counts = (
        df.groupBy(*[q(k).alias(f"__d_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias("__occ"))
        .where(F.col("__occ") > 1)
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & q(k).eqNullSafe(F.col(f"`__d_{k}`"))
    out = df.join(counts, cond, "inner").drop(*[f"__d_{k}" for k in keys])
    if count_col:
        return out.withColumnRenamed("__occ", count_col)
    return out.drop("__occ")


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """First ``n`` rows in a fixed order (a top-n, not a full sort)."""
    cols = [q(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return df.orderBy(*cols).limit(n)


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending key order; meant for the final sink only."""
    return df.orderBy(*[q(k).asc() for k in keys])


def union_periods(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, missing columns as NULL."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top_rank_per_group(df: DataFrame, keys: Sequence[str], score: str, k: int,
                       tie_break_cols: Sequence[str], salt_buckets: int = 32) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a strictly higher score) is <= k.

    Two stages keep a hot group from landing in one task: first the rank
    inside (group, salt) buckets keeps every row that could still be in the
    group's top k, then the rank is taken over those candidates only. Every
    row strictly above a kept row is itself kept, so the final rank is exact.
    Adds an INT column ``rank``.
    """
    salt = F.abs(F.xxhash64(*[q(c) for c in tie_break_cols])) % salt_buckets
    w1 = Window.partitionBy(*[q(c) for c in keys], F.col("__salt")).orderBy(q(score).desc())
    candidates = (
        df.withColumn("__salt", salt)
        .withColumn("__r1", F.rank().over(w1))
        .where(F.col("__r1") <= k)
        .drop("__salt", "__r1")
    )
    w2 = Window.partitionBy(*[q(c) for c in keys]).orderBy(q(score).desc())
    return candidates.withColumn("rank", F.rank().over(w2).cast("int")).where(F.col("rank") <= k)


def hot_keys(df: DataFrame, key: str, hot_share: float = 0.01, total: int | None = None) -> list:
    """Non-NULL keys holding at least ``hot_share`` of the rows (at most 1/hot_share keys).

    ``total`` is the row count of ``df`` when already known.
    """
    total = df.count() if total is None else total
    threshold = max(1, int(total * hot_share))
    counts = df.groupBy(q(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    return [r["__k"] for r in counts.where((F.col("__n") >= threshold) & F.col("__k").isNotNull())
            .orderBy(F.col("__n").desc()).limit(int(1 / hot_share)).collect()]


def left_join_splitting_hot_keys(left: DataFrame, right: DataFrame, key: str, right_key: str, hot: Sequence,
                                 max_right_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join on one key (NULL matches NULL) that keeps the ``hot`` keys out of single tasks.

    Rows of the hot keys are joined against a broadcast of the right rows of
    those keys, with no shuffle of the hot left rows; the other keys take an
    ordinary shuffle join. Without hot keys, or if their right rows exceed
    ``max_right_rows``, it is one shuffle join, left to adaptive execution's
    skew handling.
    """
    rk = f"__r_{right_key}"
    r = right.withColumnRenamed(right_key, rk)
    cond = q(key).eqNullSafe(F.col(f"`{rk}`"))
    hot = list(hot)
    if not hot:
        return left.join(r, cond, "left").drop(rk)
    hot_right = r.where(F.col(f"`{rk}`").isin(hot))
    if hot_right.count() > max_right_rows:
        return left.join(r, cond, "left").drop(rk)
    is_hot = q(key).isin(hot)
    hot_part = left.where(is_hot).join(F.broadcast(hot_right), cond, "left")
    cold_right = r.where(~F.col(f"`{rk}`").isin(hot) | F.col(f"`{rk}`").isNull())
    cold_part = left.where(~is_hot | q(key).isNull()).join(cold_right, cond, "left")
    return hot_part.unionByName(cold_part).drop(rk)
