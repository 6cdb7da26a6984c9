"""Exact duplicates found by sorting the normalised texts themselves.

Splitters sampled from the texts' first characters and hashes part them into
ranges, so that the sample stays small however long the texts are. Each range is
sorted by the whole texts (on disk where memory does not suffice), and equal
texts then lie side by side, where a full comparison with the neighbour tells whether a new run
begins. A text that very many documents share would fill one range, so a
small salt derived from the id follows the text in the sort key: such a group
is sorted as many runs, which are then put together by their digest, as rows
of a few bytes.

Defined results: NULL counts as the empty text, and all empty texts are equal.
Rows that repeat an id and its text belong to one group, of which one row is
kept. A NULL id stays only if no other row of its group has an id. An empty
table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablewright.llm.storage import saved
from tablewright.llm.text import lower_ascii

# A group of equal texts is sorted as up to this many runs.
RUNS_PER_TEXT = 64
HEAD_CHARS = 32


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical after lowering A-Z. Of each group the row
    with the ``keep`` ("smallest" or "largest") id stays. Returns the id,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the normalised text in UTF-8.
    """
    best, first = {
        "smallest": (F.min, F.col("id").asc_nulls_last()),
        "largest": (F.max, F.col("id").desc_nulls_last()),
    }[keep]
    rows = docs.select(
        F.col(id_col).alias("id"),
        lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("body"),
        F.pmod(F.xxhash64(id_col), F.lit(RUNS_PER_TEXT)).cast("int").alias("salt"),
    )
    rows = rows.withColumns({"head": F.left("body", F.lit(HEAD_CHARS)), "hash": F.xxhash64("body")})
    run = Window.partitionBy("head", "hash", "salt", "body").orderBy(first)
    runs = (
        rows.repartitionByRange("head", "hash", "salt")
        .withColumn("place", F.row_number().over(run))
        .withColumn("run_size", F.count(F.lit(1)).over(run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("id", F.sha2("body", 256).alias("text_sha256"), "place", "run_size")
    )
    runs = saved(runs, "text-runs")
    groups = runs.where("place = 1").groupBy("text_sha256").agg(
        best("id").alias("keep_id"), F.sum("run_size").alias("group_size")
    )
    return runs.join(groups, "text_sha256").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
