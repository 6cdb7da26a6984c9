"""Phrases whose words occur together far more often than apart, for each language.

Texts are dealt into blocks of bounded size, each holding its words as numbers.
Frequent words are ranked by their count, and a pair of neighbours becomes an
address in the square of all ranks. That square is cut into tiles: within a
block, a tile with many pairs is counted in a dense array, the pairs of sparse
tiles are sorted and counted by runs. Spark adds up the blocks' counts by address.
Each block then ranks the frequent pairs that it holds by their count, and these take
the place of words: a pair and the word after it form the next, longer phrase, and so on.

A block gets back only the words and pairs that occur in it, so no task needs the
whole vocabulary and nothing that grows with the corpus is broadcast.

Defined results: a NULL text is empty, a NULL language is ``und``. Words are
lower-cased (A-Z only). Repeated rows count each time. Very long texts are
counted whole, in a block of their own. An empty table gives no phrases. Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from tablewright.llm.storage import held, saved

BLOCK_BYTES = 4 << 20
TILE = 512  # ranks on each side of a tile
DENSE = TILE * TILE // 16  # pairs from which a tile is counted in a dense array
BREAK = b"\n"
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", BREAK * 9 + b" ")
POSITION_BITS = 33  # of a row within its partition, in monotonically_increasing_id


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from -1 on in as few bytes each as the largest needs; bytes of equal weight lie together.

    Blocks are read many at a time, so their size in memory matters as well as that of their files.
    """
    width = max((int(numbers.max(initial=0) + 1).bit_length() + 7) // 8, 1)
    planes = (numbers + 1).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + np.ascontiguousarray(planes.T).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :data[0]] = planes.T
    return whole.view("<i8").reshape(-1) - 1


def _sequences(units: bytes | None, words: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of the phrases that start at each place, and of the words; single words are their own phrases."""
    ranks = _unpacked(words)
    return (ranks if units is None else _unpacked(units)), ranks


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its distinct words with their counts, and the text as places in that list, -1 between pieces."""
    context = TaskContext.get()
    number = (context.partitionId() if context else 0) << 32
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        nonlocal number
        number += 1
        sizes.pop(lang)
        # A break on either side keeps the first and last word of neighbouring texts apart.
        text = BREAK.join(waiting.pop(lang)).lower().translate(PIECES).replace(BREAK, b" \n ")
        coded = pa.array(text.split(b" "), pa.binary()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        places = coded.indices.to_numpy()
        counts = np.bincount(places, minlength=len(words))
        real = np.array([w not in (b"", BREAK) for w in words])
        renamed = np.where(real, np.cumsum(real) - 1, -1)
        if b"" in words:
            places = places[places != words.index(b"")]
        kept = pa.array([w for w, r in zip(words, real) if r], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([lang]), pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept),
            pa.array([counts[real].tolist()], pa.list_(pa.int64())), pa.array([_packed(renamed[places])], pa.binary()),
        ], names=["block", "lang", "words", "counts", "places"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            raw = text.encode()
            if sizes.get(lang, 0) + len(raw) > BLOCK_BYTES and lang in sizes:
                yield block(lang)
            waiting.setdefault(lang, []).append(raw)
            sizes[lang] = sizes.get(lang, 0) + len(raw)
    for lang in list(waiting):
        yield block(lang)


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks and their counts."""
    if not len(first):
        return first, second, np.zeros(0, np.int64)
    width = int(second.max()) // TILE + 1
    tile = first // TILE * width + second // TILE
    cell = first % TILE * TILE + second % TILE
    order = np.argsort(tile, kind="stable")
    tile, cell = tile[order], cell[order]
    starts = np.flatnonzero(np.diff(tile, prepend=-1))
    lengths = np.diff(starts, append=len(tile))
    sparse = np.repeat(lengths < DENSE, lengths)
    address, counts = np.unique(tile[sparse] * (TILE * TILE) + cell[sparse], return_counts=True)
    found = [(address // (TILE * TILE), address % (TILE * TILE), counts)]
    for start, length in zip(starts[lengths >= DENSE], lengths[lengths >= DENSE]):
        dense = np.bincount(cell[start:start + length], minlength=TILE * TILE)
        cells = np.flatnonzero(dense)
        found.append((np.full(len(cells), tile[start]), cells, dense[cells]))
    tiles, cells, counts = (np.concatenate(part) for part in zip(*found))
    return tiles // width * TILE + cells // TILE, tiles % width * TILE + cells % TILE, counts


def _neighbours(units: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Where a phrase of ``length`` words has a frequent word after it."""
    if len(words) <= length:
        return np.zeros(0, np.int64)
    return np.flatnonzero((units[:-length] >= 0) & (words[length:] >= 0))


def _near(units: np.ndarray, length: int) -> np.ndarray:
    """Places that a phrase starting at or up to ``length`` words before them needs; the others may go."""
    near = units >= 0
    for k in range(1, length + 1):
        near[k:] |= units[:-k] >= 0
    return near


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``rank``, each row's place from 0 in this order, found without sorting in one task."""
    placed = saved(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftrightunsigned("at", POSITION_BITS)
    # One row for each partition, however many rows those have.
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "rank", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    ).drop("part", "start", "at")


BLOCK_SCHEMA = "block bigint, names binary, units binary, words binary"
ARROW_BLOCK = pa.schema([("block", pa.int64()), ("names", pa.binary()), ("units", pa.binary()), ("words", pa.binary())])


def _renamed(blocks: DataFrame, frequent: DataFrame, length: int) -> DataFrame:
    """Blocks whose ``units`` stand for phrases one word longer; -1 where that phrase is rare.

    A unit is the phrase's rank by frequency within the block, and ``names`` holds the id of each rank.
    """

    def rename(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        a, b, ids, total = (right[name].to_numpy() for name in ("a", "b", "id", "total"))
        order = np.lexsort((b, a))
        a, b, ids, total = a[order], b[order], ids[order], total[order]
        by_rank = np.argsort(-total, kind="stable")
        rank = np.empty(len(by_rank), np.int64)
        rank[by_rank] = np.arange(len(by_rank))
        for block, names, units, words in zip(*(left[name].to_pylist() for name in ("block", "names", "units", "words"))):
            units, words = _sequences(units, words)
            at = _neighbours(units, words, length)
            longer = np.full(len(units), -1)
            if len(a) and len(at):
                # Both columns become one sorted key: the place of the first among those known, then the second.
                firsts, span = np.unique(a), int(max(b.max(), words.max())) + 1
                keys = np.searchsorted(firsts, a) * span + b
                held_ids = units[at] if names is None else _unpacked(names)[units[at]]
                place = np.searchsorted(firsts, held_ids)
                known = firsts[np.minimum(place, len(firsts) - 1)] == held_ids
                wanted = place * span + words[at + length]
                hit = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                longer[at] = np.where(known & (keys[hit] == wanted), rank[hit], -1)
            near = _near(longer, length + 1)
            out.append({"block": block, "names": _packed(ids[by_rank]), "units": _packed(longer[near]), "words": _packed(words[near])})
        return pa.Table.from_pylist(out, ARROW_BLOCK)

    return blocks.groupBy("block").cogroup(frequent.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(rename, BLOCK_SCHEMA)


def _first_ranks(blocks: DataFrame, ranks: DataFrame) -> DataFrame:
    """Blocks whose ``words`` are the ranks of frequent words, -1 elsewhere; there are no ``units`` yet."""

    def rename(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        place, rank = right["place"].to_numpy(), right["rank"].to_numpy()
        for block, places in zip(left["block"].to_pylist(), left["places"].to_pylist()):
            places = _unpacked(places)
            names = np.full(max(places.max(initial=-1), place.max(initial=-1)) + 2, -1)  # the last one stands for a break
            names[place] = rank
            words = names[places]
            out.append({"block": block, "names": None, "units": None, "words": _packed(words[_near(words, 1)])})
        return pa.Table.from_pylist(out, ARROW_BLOCK)

    return blocks.groupBy("block").cogroup(ranks.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(rename, BLOCK_SCHEMA)


def _pairs(blocks: DataFrame, length: int) -> DataFrame:
    """How often (``n``) each block holds each phrase of ``length`` frequent words with one more after it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, names, units, words in zip(*(batch.column(k).to_pylist() for k in range(4))):
                units, words = _sequences(units, words)
                at = _neighbours(units, words, length)
                a, b, n = count_pairs(units[at], words[at + length])
                a = a if names is None else _unpacked(names)[a]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), block)), pa.array(a), pa.array(b), pa.array(n)], names=["block", "a", "b", "n"])

    return blocks.mapInArrow(count, "block bigint, a bigint, b bigint, n bigint")


def _longer(blocks: DataFrame, length: int, longest: int, least: int) -> list[DataFrame]:
    """The frequent phrases of each length above ``length``, from blocks that hold the ranks of those of ``length``."""
    pairs = _pairs(blocks, length)
    if length + 1 == longest:
        totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
        return [saved(totals, "frequent-phrases")]
    # All rows of a pair meet in one task, at most one for each block. There they are
    # added up and named after the place of one of them, so names need no join.
    dealt = pairs.repartition("a", "b").withColumn("at", F.monotonically_increasing_id())
    pair = Window.partitionBy("a", "b")
    named = dealt.select("block", "a", "b", F.sum("n").over(pair).alias("total"), F.min("at").over(pair).alias("id"))
    with held(named.where(F.col("total") >= least), "frequent-pairs") as frequent:
        found = saved(frequent.drop("block").distinct(), "frequent-phrases")
        with held(_renamed(blocks, frequent, length), "ranked-phrases") as renamed:
            return [found, *_longer(renamed, length + 1, longest, least)]


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, list[DataFrame]]:
    """Words and phrases that occur ``least`` times or more.

    Returns the words (``lang``, ``word``, ``total``, ``rank`` and ``n``, all
    words of the language) and for each further length the phrases: ``total``,
    ``a`` and ``b``, the id of the phrase without its last word (the rank of a
    single word) and the rank of that word, and, but for the longest, their own ``id``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")), F.coalesce(F.col(text_col), F.lit("")))
    found = texts.mapInArrow(_blocks, "block bigint, lang string, words array<string>, counts array<bigint>, places binary")
    with held(found, "word-blocks") as blocks:
        listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).select(
            "block", "lang", "place", "entry.words", "entry.counts")
        totals = listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("total")).where(F.col("total") >= least)
        # One row for each language.
        sizes = blocks.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda x, y: x + y).alias("n")).groupBy("lang").agg(F.sum("n").alias("n"))
        words = saved(ranked(totals, F.desc("total"), F.asc("lang"), F.asc("word")).join(sizes, "lang"), "frequent-words")
        known = listed.join(words.select("lang", F.col("word").alias("words"), "rank"), ["lang", "words"]).select("block", "place", "rank")
        named = saved(_first_ranks(blocks.select("block", "places"), known), "ranked-words")
    return words, _longer(named, 1, longest, least)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) in exact decimal arithmetic."""
    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(15,0)")

    above = (whole(a) * whole(a)) * F.lit(1_000_000).cast("decimal(7,0)")
    below = whole(left) * whole(right)
    # The division is exact: its remainder is taken off first.
    return ((above - above % below) / below).cast("bigint")


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by how much their parts attract each other.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores floor(1000000 a a / (l r)), by its weakest cut. Phrases
    with at least half their occurrences inside one longer phrase are left out.
    Ties go to the more frequent phrase, then to the first by bytes. ``n``
    counts all words of the language.
    """
    words, (pairs, triples) = count_phrases(docs, 3, least, text_col, lang_col)
    first = words.select(F.col("rank").alias("a"), "lang", "n", F.col("word").alias("w1"), F.col("total").alias("f1"))
    last = words.select(F.col("rank").alias("b"), F.col("word").alias("w2"), F.col("total").alias("f2"))
    pairs = saved(pairs.join(first, "a").join(last, "b"), "phrases-of-two")

    head = pairs.select(F.col("id").alias("a"), "lang", "n", F.col("b").alias("middle"), "w1", "w2", "f1", F.col("total").alias("f12"))
    tail = pairs.select(F.col("a").alias("middle"), "b", F.col("w2").alias("w3"), F.col("f2").alias("f3"), F.col("total").alias("f23"),
                        F.col("id").alias("tail"))
    triples = saved(triples.join(head, "a").join(tail, ["middle", "b"]).withColumns({
        "cut1": _score("total", "f1", "f23"), "cut2": _score("total", "f12", "f3")}), "phrases-of-three")
    early = F.col("cut1") <= F.col("cut2")
    longer = triples.select(
        "lang", "n", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("total").alias("a"),
        F.when(early, F.col("f1")).otherwise(F.col("f12")).alias("l"), F.when(early, F.col("f23")).otherwise(F.col("f3")).alias("r"),
        F.least("cut1", "cut2").alias("score"),
    )
    within = triples.select(F.explode(F.array("a", "tail")).alias("id"), "total").groupBy("id").agg(F.max("total").alias("longer"))
    shorter = pairs.join(within, "id", "left").where(F.col("longer").isNull() | (2 * F.col("longer") < F.col("total"))).select(
        "lang", "n", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("total").alias("a"), F.col("f1").alias("l"), F.col("f2").alias("r"),
        _score("total", "f1", "f2").alias("score"),
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that a large language is not sorted in one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    candidates = longer.unionByName(shorter).withColumn("part", part)
    near = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranks = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")
    return near.withColumn("rank", ranks).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
