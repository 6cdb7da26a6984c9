"""Parameterized queries over warehouse tables.

Dates and labels are bound as named SQL parameters, never formatted into
the query text, and tables are passed as DataFrames (catalog tables,
Parquet folders or JDBC reads), so the same query runs against any source
and its filters still reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def scan_query(spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None,
               tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``sql`` with ``:name`` parameters bound from ``params``.

    ``tables`` maps the names used in ``{braces}`` in the query to
    DataFrames, for example ``{"delivery": spark.read.parquet(path)}``.
    """
    return spark.sql(sql, args=dict(params or {}), **dict(tables or {}))

