"""Packing of tokenised documents into sequences of a fixed capacity.

Documents longer than a sequence are cut, shorter ones are packed by best fit:
the longest documents come first, and each takes the smallest gap that holds it.

Lengths are whole numbers up to the capacity, so documents fall into few
classes of equal length, and sequences into runs of neighbours with equal gaps.
The packing goes in bulk steps, one per length, the longest first: a sweep over
the sorted gaps finds the successors of that length, documents are dealt to
them by rank, and the gaps shrink. A step needs only how many documents have
the length, so the steps handle some thousand runs whatever the number of
documents. What grows with the corpus (tokenising, ranking documents within
their length, looking up their places) is distributed.

Defined results: a NULL text counts as empty; an empty document is its end
token. Repeated rows are packed each. An empty table gives an empty result.
Only the id and text columns are read.
"""

from __future__ import annotations

import zlib
from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablewright.llm.bpe import load_bpe, tokenizer_json
from tablewright.llm.storage import saved

PLAN_COLUMNS = "length bigint, first_rank bigint, n bigint, per_sequence bigint, first_sequence bigint, first_offset bigint"


def cut_documents(
    docs: DataFrame, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """The pieces of every document: its ids, then ``end_id``, cut only where longer than ``capacity``.

    All pieces of a cut document are full but the first, which takes the rest.
    Returns the id, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    source = tokenizer_json(tokenizer)
    ending = end_id.to_bytes(4, "little")
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_bpe(source).encode
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + ending
                total = len(ids) // 4
                start = 0
                for piece in range(-(-total // capacity)):
                    stop = start + capacity if piece else (total - 1) % capacity + 1
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(ids[4 * start:4 * stop]))
                    start = stop
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=[id_col, "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length, as few rows.

    A row (length, first_rank, n, per_sequence, first_sequence, first_offset)
    puts the documents of that length with ranks from ``first_rank`` on into
    sequences from ``first_sequence`` on, ``per_sequence`` side by side in each.
    """
    plan = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), smallest gap first
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        place = next((k for k, run in enumerate(gaps) if run[0] >= length), len(gaps))
        fitting, gaps = gaps[place:], gaps[:place]
        while left:
            if fitting:
                gap, first, size = fitting.pop(0)
            else:
                gap, first, size = capacity, opened, -(-left // (capacity // length))
                opened += size
            per = gap // length
            used, rest = min(size, left // per), 0
            if used:
                plan.append((length, rank, used * per, per, first, capacity - gap))
                insort(gaps, (gap - per * length, first, used))
                left, rank = left - used * per, rank + used * per
            if left and used < size:
                # The last documents of this length fill one sequence in part.
                plan.append((length, rank, left, left, first + used, capacity - gap))
                insort(gaps, (gap - left * length, first + used, 1))
                left, rest = 0, 1
            if used + rest < size:
                insort(fitting, (gap, first + used + rest, size - used - rest))
        gaps = sorted(gaps + fitting)
    return plan


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed by best fit on ``length``.

    ``order`` names columns that identify a piece; they settle ranks among
    pieces of equal length. No length may exceed ``capacity``.
    """
    spark = pieces.sparkSession
    # A very common length is ranked in parts, each behind all earlier ones.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("length", "part").orderBy(*order)
    ranked = (
        parted.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["length", "part"])
        .withColumn("rank", F.col("part_start") + F.col("place"))
    )
    # At most one count for each possible length, however many pieces there are.
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity), PLAN_COLUMNS).withColumnRenamed("length", "of_length")
    slot = F.col("rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(plan),
        (F.col("length") == F.col("of_length")) & (slot >= 0) & (slot < F.col("n")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(slot / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + slot % F.col("per_sequence") * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    pieces = saved(cut_documents(docs, capacity, end_id, id_col, text_col, tokenizer), "packing-pieces")
    return pack(pieces, capacity, [id_col, "piece", "start", "ids_crc32"])
