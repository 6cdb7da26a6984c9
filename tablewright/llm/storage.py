"""Cutting a long plan by writing an intermediate table to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tablewright.session import fresh_folder, remove_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder, and read back.

    Later steps start from these files, so a lost executor costs no more than
    the tasks it ran, and a table that several steps read is computed once.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def held(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`saved`, but the files are removed at the end of the block.

    For large tables that only other saved tables are made from: what is
    returned must not read them.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(folder)
    finally:
        remove_folder(df.sparkSession, folder)
