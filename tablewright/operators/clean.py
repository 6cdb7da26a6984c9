"""Projection, filtering and cleaning operators: DataFrame in, DataFrame out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.text import UNICODE_WHITESPACE, strip_unicode


def q(name: str) -> Column:
    """Column by exact name, quoted so names with spaces or dots work."""
    return F.col(f"`{name}`")


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns if present; absent names are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact name."""
    return df.withColumnsRenamed(dict(mapping))


def add_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Add literal columns; a value of None adds a NULL string column."""
    return df.withColumns(
        {k: (F.lit(v) if v is not None else F.lit(None).cast("string")) for k, v in values.items()}
    )


def filter_equals(df: DataFrame, col: str, value: Any) -> DataFrame:
    """Rows whose column equals a value."""
    return df.where(q(col) == F.lit(value))


def filter_period(df: DataFrame, start_col: str, end_col: str, lo: date | str, hi: date | str) -> DataFrame:
    """Rows whose [start, end] span lies wholly inside [lo, hi], bounds included."""
    lo_d = F.lit(lo).cast("date")
    hi_d = F.lit(hi).cast("date")
    return df.where((q(start_col) >= lo_d) & (q(end_col) <= hi_d))


def filter_like(
    df: DataFrame,
    col_suffix: tuple[str, str] | None = None,
    exclude_substrings: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Case-sensitive suffix match and substring exclusions; NULL fails both.

    ``col_suffix`` is (column, suffix) that must end the value;
    ``exclude_substrings`` maps a column to substrings it must not contain.
    """
    cond = F.lit(True)
    if col_suffix is not None:
        c, suffix = col_suffix
        cond = cond & q(c).endswith(suffix)
    for c, subs in (exclude_substrings or {}).items():
        for s in subs:
            cond = cond & ~q(c).contains(s)
    return df.where(cond)


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where a column is NULL."""
    return df.where(q(col).isNull())


def drop_all_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.dropna(how="all")


def _fill(dt: T.DataType, value: Any) -> Column | None:
    """``value`` as a filling for a column type; None for types that a number or text cannot fill."""
    if isinstance(dt, (T.NumericType, T.StringType)):
        return F.lit(value).cast(dt)
    if isinstance(dt, T.BooleanType) and value in (0, 1):
        return F.lit(bool(value))
    return None


def fill_nulls(df: DataFrame, value: Any = 0, cols: Iterable[str] | None = None) -> DataFrame:
    """Fill NULLs in the given columns (all by default).

    The fill reaches text columns too: with the default 0 they get '0', as a
    spreadsheet-style fill would. Dates, timestamps and nested values have no
    zero and stay NULL.
    """
    targets = set(cols) if cols is not None else set(df.columns)
    out = []
    for f in df.schema.fields:
        fill = _fill(f.dataType, value) if f.name in targets else None
        out.append(q(f.name) if fill is None else F.coalesce(q(f.name), fill).alias(f.name))
    return df.select(*out)


def trimmed_names(names: Iterable[str]) -> list[str]:
    """Column names without surrounding whitespace; raise if two become equal.

    Spark resolves names case-insensitively by default, so names equal up to
    case also count as a collision.
    """
    stripped = [c.strip(UNICODE_WHITESPACE) for c in names]
    if len({c.lower() for c in stripped}) != len(stripped):
        raise ValueError(f"column names collide after trimming: {stripped}")
    return stripped


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from column names; raise on collisions."""
    return df.toDF(*trimmed_names(df.columns))


def trim_values(df: DataFrame) -> DataFrame:
    """Strip Unicode whitespace around every string value; other types unchanged."""
    return df.select(
        *[
            strip_unicode(q(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else q(f.name)
            for f in df.schema.fields
        ]
    )


def replace_value(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole-cell values of one column (exact, case-sensitive)."""
    expr = q(col)
    for old, new in mapping.items():
        expr = F.when(q(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def weighted_value(flag: Column, weight: Column) -> Column:
    """Flag times weight, both as DOUBLE."""
    return flag.cast("double") * weight.cast("double")


def row_sum(cols: Iterable[Column]) -> Column:
    """Sum across columns, a NULL adding nothing."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return total
