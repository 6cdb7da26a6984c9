"""Near-duplicate documents by SuperMinHash.

1. A document's set is its distinct shingles of some words, as 64-bit hashes.
   Documents with equal sets become one class, so later steps see each set once.
2. Classes get a SuperMinHash signature, cut into bands; classes that agree in a
   band are candidates. Bands are sized so that a pair at the threshold, whatever
   it is, has no common band at most once in 90,000 times.
3. Candidates that hang together form a block group. All links inside it are
   confirmed on the full sets, block by block: a large group is dealt out as
   pairs of blocks, so no task holds more than two blocks, and each returns at
   most one link per class, enough to connect what belongs together.
4. Union-find over the confirmed links gives the components.

Defined results: a document without words (or a NULL text) has an empty set and
is linked with nothing, other empty documents included. A document with fewer
words than a shingle has its whole word sequence as only shingle. Repeated rows
are copies of each other. An empty table gives an empty result. Only the id and
text columns are read; ids must not be NULL for a document to be linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.storage import saved
from tablewright.llm.text import lower_ascii, split_words, window_hashes

SLOTS = 293  # a prime, see super_minhash
BLOCK = 400
STEP_SHINGLES = 200_000
_MASK = np.uint64((1 << 55) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values, one for each input value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def super_minhash(shingles: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Signatures of sets that lie one after another in ``shingles``.

    Every element visits the slots in an order of its own and offers its k-th
    slot the value k plus a random fraction; a slot keeps the least offer. As an
    element's offers are spread over all levels, slots agree less by chance
    together than with independent hashes, and estimates vary less. A set is
    done when no later offer can win: all its slots are taken at the level just
    offered. The orders are steps of ``a * k + b`` modulo a prime number of
    slots, under which any two slots hold every pair of levels equally often.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    seed = mixed(shingles.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    slot = (seed % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((seed >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64)
    values = np.full((len(lengths), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = values.reshape(-1)
    for level in range(SLOTS):
        offer = (mixed(seed + np.uint64(level + 1)) & _MASK) | np.uint64(level << 55)
        np.minimum.at(flat, owner * SLOTS + slot, offer)
        going = values.max(axis=1) >= np.uint64((level + 1) << 55)
        going &= lengths > 0
        if not going.any():
            break
        if not going[owner].all():
            on = going[owner]
            owner, seed, slot, step = owner[on], seed[on], slot[on], step[on]
        slot += step
        slot[slot >= SLOTS] -= SLOTS
    return values


def band_rows(percent: int) -> int:
    """The longest bands that miss a pair of ``percent`` similarity at most once in 90,000 times."""
    return max(n for n in range(1, SLOTS + 1) if n == 1 or (1 - (percent / 100) ** n) ** (SLOTS // n) <= 1 / 90_000)


def _bands(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.RecordBatch]:
    """Replace each row's shingles, the last column, by one hash per band of ``n_rows`` slots."""
    n_bands = SLOTS // n_rows
    for batch in batches:
        sets = batch.column(batch.num_columns - 1)
        offsets = sets.offsets.to_numpy().astype(np.int64)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + STEP_SHINGLES, "right")) - 1)
            stop = min(stop, batch.num_rows, start + 4096)
            part = sets.values.to_numpy()[offsets[start]:offsets[stop]]
            signatures = super_minhash(part, np.diff(offsets[start:stop + 1]))
            rows = signatures[:, :n_bands * n_rows].reshape(-1, n_bands, n_rows)
            keys = np.arange(1, n_bands + 1, dtype=np.uint64)[None, :].repeat(len(rows), 0)
            for k in range(n_rows):
                keys = mixed(keys * np.uint64(31) + rows[:, :, k])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, n_bands, dtype=np.int32)), pa.array(keys.reshape(-1).view(np.int64))
            )
            others = [column.slice(start, stop - start) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*others, lists], names=[*batch.schema.names[:-1], "bands"])
            start = stop


def shingle_sets(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``shingles``, the sorted distinct hashes of runs of ``words`` words."""
    return (
        docs.select(F.col(id_col).alias("id"), split_words(lower_ascii(F.coalesce(F.col(text_col), F.lit("")))).alias("words"))
        .select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
        .select("id", F.when(F.size("hashes") >= words, window_hashes("hashes", words))
                .when(F.size("hashes") > 0, F.array(F.xxhash64("hashes")))
                .otherwise(F.array().cast("array<bigint>")).alias("shingles"))
        .select("id", F.sort_array(F.array_distinct("shingles")).alias("shingles"))
    )


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray], percent: int, left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """Links that connect what the sets at ``percent`` or more similarity connect.

    Only pairs with one set in ``left`` and one in ``right`` (both masks) are compared.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    codes, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[inverse] > 1  # a shingle of one set only adds to no intersection
    rank = np.cumsum(counts > 1) - 1
    column, owner = rank[inverse[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    rows, columns = np.flatnonzero(left), np.flatnonzero(right)
    common = np.zeros((len(rows), len(columns)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, (at, at + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[here], column[here] - at] = 1
        common += held[rows] @ held[columns].T
    common = common.astype(np.int64)
    union = sizes[rows][:, None] + sizes[columns][None, :] - common
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for i, j in zip(*np.nonzero(100 * common >= percent * union)):
        a, b = root(rows[i]), root(columns[j])
        if a != b:
            parent[a] = b
            links.append((ids[rows[i]], ids[columns[j]]))
    return links


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns per row the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (whether that is the row's own id).
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    described = shingle_sets(docs, words, id_col, text_col).select(
        "id", F.size("shingles").cast("bigint").alias("n_shingles"),
        F.xxhash64("shingles").alias("f1"), F.xxhash64(F.lit(1), "shingles").alias("f2"), "shingles",
    )
    n_rows = band_rows(percent)
    members = saved(
        described.mapInArrow(lambda batches: _bands(batches, n_rows), f"id {id_type}, n_shingles bigint, f1 bigint, f2 bigint, bands array<bigint>"),
        "signatures",
    )
    classes = members.where("n_shingles > 0 AND id IS NOT NULL").groupBy("f1", "f2").agg(F.min("id").alias("class"))
    classes = saved(classes, "shingle-set-classes")
    banded = members.select("id", "bands").join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    bands = saved(banded.select("id", F.posexplode("bands").alias("band", "key")), "bands")
    buckets = bands.groupBy("band", "key").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = bands.join(buckets, ["band", "key"]).select(F.col("id").alias("a"), "b")
    groups = saved(connected_components(near), "candidate-groups")

    # Within a group, sets are ordered by size and dealt into blocks of equal length.
    sized = groups.join(members.select(F.col("id").alias("node"), "n_shingles").distinct(), "node")
    blocks = saved(_with_blocks(sized), "candidate-blocks")
    spans = blocks.groupBy("component", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = spans.select("component", F.col("block").alias("block2"), F.col("low").alias("low2"), F.col("high").alias("high2"))
    # Sets whose sizes differ too much cannot be similar, whatever they hold.
    tasks = spans.join(other, "component").where(
        (F.col("block") <= F.col("block2")) & (100 * F.col("high") >= percent * F.col("low2"))
    ).select("component", F.col("block").alias("x"), F.col("block2").alias("y"))
    sides = tasks.select("component", "x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).join(blocks, "node")
    texts = texts.select(F.struct("component", "block", "node").alias("place"), "text")
    held = shingle_sets(texts, words, "place", "text").select("id.*", "shingles")

    def confirm(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, x, y = key
        group = group.drop_duplicates("node")
        block = group["block"].to_numpy()
        links = confirmed_links(group["node"].to_numpy(), list(group["shingles"]), percent, block == x, block == y)
        return pd.DataFrame(links, columns=["a", "b"])

    links = sides.join(held, ["component", "block"]).groupBy("component", "x", "y").applyInPandas(
        confirm, f"a {id_type}, b {id_type}"
    )
    found = connected_components(links).select(F.col("node").alias("class"), "component")
    component = classes.join(found, "class", "left").select("f1", "f2", F.coalesce("component", "class").alias("of_set"))
    own = F.when(F.col("n_shingles") > 0, F.col("of_set"))
    return members.join(component, ["f1", "f2"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce(own, F.col("id")).alias("component_id"),
        F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"),
    )


def _with_blocks(sized: DataFrame) -> DataFrame:
    """Add ``block``: places of about ``BLOCK`` sets of similar size in each group.

    Groups are counted by set size first, so that a very large group is not
    sorted in one task; sets of equal size are spread by hash.
    """
    per_size = sized.groupBy("component", "n_shingles").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("component").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_size.withColumn("start", F.coalesce(F.sum("n").over(upto), F.lit(0)))
    place = F.col("start") + F.pmod(F.xxhash64("node"), F.col("n"))
    return sized.join(starts, ["component", "n_shingles"]).select(
        "component", "node", "n_shingles", F.floor(place / BLOCK).alias("block")
    )
