"""Lines that repeat, exactly or nearly, anywhere in a corpus.

1. Lines are normalised (lower case, single spaces); equal ones form a class.
2. A class gets a MinHash signature of its character shingles, cut into bands.
   Classes that agree in a band share a bucket; lines at the threshold miss each
   other in all bands once in 4,000 times.
3. Every class of a bucket is compared with two of its members, drawn at random,
   on the exact Jaccard similarity of all shingles. That connects most buckets.
4. In buckets that are still in parts, the remaining pairs are compared too, but
   for those inside the largest part: blocks of lines are dealt out in pairs, so
   no task holds more than two blocks, and each returns links, not pairs.
5. Union-find over all links joins classes to components, of which the first line
   stays: the one of the smallest id, then the smallest line number.

Signatures and comparisons run over Arrow batches in NumPy, everything else is
built from DataFrame functions.

Defined results: a line shorter than a shingle repeats only lines that equal it.
Blank lines always stay. A NULL text stays NULL. Rows that repeat an id and its
text count as one document. Documents with a NULL id come first. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.near_duplicates import confirmed_links, mixed
from tablewright.llm.storage import saved

SHINGLE_CHARS = 9
BANDS = 16
BAND_ROWS = 4
STEP_CHARS = 30_000
STEP_LINES = 20_000
STEP_ROWS = 512
LEAST_PARTS = 1024  # of the band keys, each grouped at once
KEYS_PER_PART = 4_000_000
BLOCK = 400
MARK_WORDS = 1 << 21
_SEEDS = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32)


def _normal(line: str) -> str:
    return " ".join(line.lower().split())


def _shingles(text: str) -> np.ndarray:
    """A hash of each run of ``SHINGLE_CHARS`` characters, in order."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    runs = len(codes) - SHINGLE_CHARS + 1
    hashes = codes[:runs].copy()
    for k in range(1, SHINGLE_CHARS):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += codes[k:k + runs]
    return mixed(hashes)


def _band_keys(lines: list[str]) -> np.ndarray:
    """Per line, a hash for each band of its MinHash signature."""
    ends = np.cumsum([len(line) for line in lines])
    starts = np.concatenate([[0], ends[:-1]])
    # Runs that reach into the next line are left out: every second span is kept.
    spans = np.stack([starts, ends - SHINGLE_CHARS + 1], 1).reshape(-1)
    shingles = np.append(_shingles("".join(lines)), np.uint64(0)).astype(np.uint32)
    least = np.empty((len(lines), BANDS * BAND_ROWS), np.uint64)
    offers = np.empty_like(shingles)
    # The greatest value of an order is the least of the reverse one.
    for k in range(0, BANDS * BAND_ROWS, 2):
        np.bitwise_xor(shingles, _SEEDS[k], out=offers)
        np.multiply(offers, _SEEDS[k + 1] | np.uint32(1), out=offers)
        least[:, k] = np.minimum.reduceat(offers, spans)[::2]
        least[:, k + 1] = np.maximum.reduceat(offers, spans)[::2]
    rows = least.reshape(-1, BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(lines), 0)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(31) + rows[:, :, k])
    return keys.view(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All batches in slices of few rows, which bounds what is held of their lines."""
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_ROWS):
            yield batch.slice(at, STEP_ROWS)


def _lines(batch: pa.RecordBatch) -> Iterator[tuple[int, int, str]]:
    """Row, line number and normalised line of all lines that are not blank."""
    for row, text in enumerate(batch.column("text")):
        for number, line in enumerate((text.as_py() or "").split("\n")):
            if line := _normal(line):
                yield row, number, line


def _class(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``doc`` and ``text`` to one row per line with its class."""
    for batch in _slices(batches):
        found = [(row, number, _class(line)) for row, number, line in _lines(batch)]
        rows, numbers, classes = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
             pa.array(np.array(classes, np.uint64).view(np.int64))], names=["doc", "line_no", "class"],
        )


def _banded(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From ``text`` to the band keys of its lines and their classes, packed by ``parts`` of the key space."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            keys = np.concatenate([k.reshape(-1) for k, _ in held])
            part = keys % parts
            order = np.argsort(part, kind="stable")
            keys, classes = keys[order], np.concatenate([c for _, c in held])[order // BANDS]
            found, starts = np.unique(part[order], return_index=True)
            spans = list(zip(starts, [*starts[1:], len(keys)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), *(pa.array([x[i:j].tobytes() for i, j in spans], pa.binary()) for x in (keys, classes))],
                names=["part", "keys", "classes"],
            )

        seen, held, lines, chars = set(), [], [], 0
        for batch in _slices(batches):
            for _, _, line in _lines(batch):
                known = _class(line)
                if len(line) < SHINGLE_CHARS or known in seen:
                    continue
                seen.add(known)
                lines.append((known, line))
                chars += len(line)
                if chars >= STEP_CHARS:
                    held.append((_band_keys([x for _, x in lines]), np.array([k for k, _ in lines], np.uint64).view(np.int64)))
                    lines, chars = [], 0
                if len(seen) >= STEP_LINES and not lines:
                    yield packed(held)
                    seen, held = set(), []
        if lines:
            held.append((_band_keys([x for _, x in lines]), np.array([k for k, _ in lines], np.uint64).view(np.int64)))
        if held:
            yield packed(held)

    return band


def _buckets(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of all buckets with two or more classes, and two random ones of each."""
    keys, classes = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("keys", "classes"))
    drawn = classes ^ keys  # orders the members of each bucket in a way of its own
    order = np.lexsort((drawn, keys))
    keys, drawn = keys[order], drawn[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (drawn[1:] != drawn[:-1]))
    keys, drawn = keys[new], drawn[new]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    low, high, size = drawn[starts].repeat(sizes), drawn[starts + sizes - 1].repeat(sizes), sizes.repeat(sizes)
    found = pd.DataFrame({"key": keys, "class": drawn ^ keys, "low": low ^ keys, "high": high ^ keys, "n": size})
    return found[size > 1]


def _texts_of(marked: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From ``text`` to the lines whose classes are marked, with their numbers of distinct shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = marked.value
        for batch in _slices(batches):
            lines = {_class(line): line for _, _, line in _lines(batch) if len(line) >= SHINGLE_CHARS}
            classes = np.array(list(lines), np.uint64)
            place = classes % np.uint64(64 * len(words))
            on = (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            held = [line for line, marked_too in zip(lines.values(), on) if marked_too]
            sizes = [len(np.unique(_shingles(line))) for line in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(classes[on].view(np.int64)), pa.array(held, pa.string()), pa.array(sizes, pa.int32())],
                names=["class", "line", "size"],
            )

    return read


def _marks(classes: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the bits of all ``classes`` are set; a few others share them."""
    place = F.col("class").bitwiseAND(64 * MARK_WORDS - 1)
    bit = F.expr("shiftleft(1L, cast(class & 63 AS int))")
    found = classes.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(MARK_WORDS, np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return words.view(np.uint64)


def _similar(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From pairs ``a``, ``b`` with their lines to the pairs that are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("line_a"), batch.column("line_b")):
                x, y = (np.unique(_shingles(line.as_py())) for line in (one, other))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return compare


def _remaining_links(members: DataFrame, links: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the parts into which ``links`` leave the members of a bucket."""
    parts = connected_components(links).withColumnRenamed("node", "class")
    # Buckets of up to three members have had all their pairs compared.
    placed = members.where("n > 3").select("key", "class").join(parts, "class", "left").select(
        "key", "class", F.coalesce("component", "class").alias("component")
    )
    placed = saved(placed, "line-bucket-parts")
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    split = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    main_blocks, blocks = F.ceil(F.col("main.n") / BLOCK), F.ceil((F.col("n") - F.col("main.n")) / BLOCK)
    split = split.select("key", F.col("main.component").alias("main"), main_blocks.alias("main_blocks"), blocks.alias("blocks"))
    # Blocks of the largest part have negative numbers and are not paired with each other.
    in_main, spread = F.col("component") == F.col("main"), F.xxhash64("class")
    block = F.when(in_main, -1 - F.pmod(spread, "main_blocks")).otherwise(F.pmod(spread, "blocks"))
    dealt = placed.join(split, "key").withColumn("in_main", in_main).withColumn("block", block)
    own, others = F.col("block"), F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    pairs = F.when(F.col("in_main"), F.transform(others, lambda x: F.struct(x.alias("x"), own.alias("y")))).otherwise(F.concat(
        F.transform(others, lambda x: F.struct(F.least(x, own).alias("x"), F.greatest(x, own).alias("y"))),
        F.transform(F.sequence(F.lit(1).cast("bigint"), "main_blocks"), lambda y: F.struct(own.alias("x"), (-y).alias("y"))),
    ))
    tasks = dealt.join(texts, "class").select("key", "class", "component", "block", "line", "size", F.inline(pairs))

    def confirm(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, x, y = key
        at, part, size = (group[c].to_numpy() for c in ("block", "component", "size"))
        # Only unconnected lines with sets of similar size can add a link.
        open_pairs = (at == x)[:, None] & (at == y) & (part[:, None] != part)
        open_pairs &= 100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)
        on = open_pairs.any(axis=0) | open_pairs.any(axis=1)
        if not on.any():
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        sets = [np.unique(_shingles(line)) for line in group["line"][on]]
        links = confirmed_links(group["class"].to_numpy()[on], sets, percent, at[on] == x, at[on] == y)
        return pd.DataFrame(links, columns=["a", "b"])

    return tasks.groupBy("key", "x", "y").applyInPandas(confirm, "a bigint, b bigint")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, which tells documents apart even if ids repeat, and ``text``."""
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).alias("doc"),
                       F.col(text_col).alias("text"))


def find_duplicate_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to drop: ``doc`` (a struct of ``id`` and text digest) and ``line_no`` from 0."""
    texts = _keyed(docs, id_col, text_col)
    doc_type = texts.schema["doc"].dataType.simpleString()
    lines = saved(texts.mapInArrow(_numbered, f"doc {doc_type}, line_no int, class bigint"), "lines")
    classes = saved(lines.groupBy("class").agg(F.min(F.struct("doc", "line_no")).alias("first")), "line-classes")

    # More parts for more lines, so that what one task groups stays the same.
    parts = max(LEAST_PARTS, lines.count() * BANDS // KEYS_PER_PART)
    packed = texts.select("text").mapInArrow(_banded(parts), "part int, keys binary, classes binary")
    members = saved(packed.groupBy("part").applyInPandas(
        _buckets, "key bigint, class bigint, low bigint, high bigint, n bigint"
    ), "line-buckets")
    met = members.select(F.col("class").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    near = saved(met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line-pairs")

    marked = docs.sparkSession.sparkContext.broadcast(_marks(members.select("class")))
    found = texts.select("text").mapInArrow(_texts_of(marked), "class bigint, line string, size int")
    found = saved(found.dropDuplicates(["class"]), "line-texts")
    # Sets whose sizes differ too much cannot be similar, whatever they hold.
    sizes = found.select("class", "size")
    sized = near.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").where(
        100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    )
    pairs = sized.join(found.select(F.col("class").alias("a"), F.col("line").alias("line_a")), "a").join(
        found.select(F.col("class").alias("b"), F.col("line").alias("line_b")), "b"
    )
    links = saved(pairs.mapInArrow(_similar(percent), "a bigint, b bigint"), "line-links")
    links = links.union(_remaining_links(members, links, found, percent))
    components = saved(connected_components(links).withColumnRenamed("node", "class"), "line-components")

    staying = classes.join(components, "class", "left").select(
        "class", "first", F.coalesce("component", "class").alias("component")
    )
    leading = staying.groupBy("component").agg(F.min("first").alias("stays"))
    stays = staying.join(leading, "component").select("class", "stays")
    return lines.select("doc", "line_no", "class").join(stays, "class").where(F.struct("doc", "line_no") != F.col("stays")).select("doc", "line_no")


def per_document(lines: DataFrame) -> DataFrame:
    """One row per document with lines to drop: ``doc`` and the sorted ``dropped_lines``."""
    return lines.groupBy("doc").agg(F.sort_array(F.collect_set("line_no")).alias("dropped_lines"))


def drop_duplicate_lines(
    docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without its duplicate lines; all rows and columns stay, in the same order of columns.

    A document that loses every line keeps an empty text.
    """
    dropped = per_document(find_duplicate_lines(docs, percent, id_col, text_col))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = row.select("row", F.struct(F.col("row")[id_col].alias("id"), F.xxhash64(F.col("row")[text_col]).alias("digest")).alias("doc"))
    joined = keyed.join(dropped, "doc", "left").withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped_lines"))
    text = F.when(F.col("dropped_lines").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(staying, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
