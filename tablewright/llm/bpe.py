"""Byte-pair encoding and decoding with a published tokenizer.

``encode_documents`` gives every text the ids that the ``tokenizers`` library
gives it, and ``decode_documents`` turns ids back into text.

A text is parted into pieces (words with their leading space, runs of white
space, ...), between which no merge happens. Short pieces are merged at once
and remembered. A piece may also be very long, such as a megabyte of letters
without a space; it goes through a transducer that reads byte by byte and keeps
only the part of the encoding that can still change:

* the encoding of every prefix ends in one token, and dropping that token
  leaves the encoding of a shorter prefix;
* no token has more than ``lookahead`` bytes, the longest token that the merge
  list can build, so whatever follows, the next token to end starts at one of
  the last ``lookahead`` places;
* tokens shared by the encodings of all those prefixes are therefore final, and
  are emitted.

Decoding feeds the bytes of the tokens to an incremental UTF-8 decoder, which
holds back a character until its last byte has come.

Defined results: NULL counts as the empty text, which has no ids. Repeated rows
are encoded each. An empty table gives an empty result. Only the id and text
columns are read.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

# How byte-level tokenizers part a text; no merge crosses the borders.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The same for texts of these characters alone, with every class spelled out, which Python's own matcher reads faster.
COMMON = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028))]
_L, _N, _S = ("".join(re.escape(c) for c in COMMON if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}", r"\s"))
COMMON_PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
UNCOMMON = re.compile("[^\0-\u024f\u2010-\u2027]")
# Libraries disagree on the class of characters that Unicode has not assigned.
UNASSIGNED = regex.compile(r"\p{Cn}")
# Pieces up to this many characters are merged at once and remembered.
SHORT_PIECE = 64
REMEMBERED_PIECES = 400_000
IDS_PER_STEP = 65_536
ID_BITS = 0xFFFFFFFF
NO_MERGE = 1 << 62


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The letters by which tokenizer files write bytes: printable ones as themselves."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _PieceIds(dict):
    """Ids of short pieces, as packed little-endian 32-bit integers."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= SHORT_PIECE:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


class ByteBpe:
    """Encoder and decoder for one byte-level tokenizer file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.id_of = {to_bytes(token): i for token, i in vocab.items()}
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        self.single = [self.id_of[bytes([b])] for b in range(256)]
        # (left id, right id) -> rank of the merge, with the id of the result in the low bits
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank << 32 | vocab[left + right]
        self.lookahead = max(map(len, self.id_of))
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added = {text: struct.pack("<I", i) for text, i in added.items()}
        self.bytes_of |= {i: text.encode() for text, i in added.items()}
        self.split_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")" if added else r"(?!)()"
        )
        self.piece_ids = _PieceIds(self.encode_piece)
        self._endings: set[bytes] | None = None
        self._pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data``: the leftmost pair of the lowest rank is merged until none is left."""
        ids = [self.single[b] for b in data]
        known = self.merges.get
        ranks = [known(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            ids[at:at + 2] = [best & ID_BITS]
            del ranks[at]
            if at:
                ranks[at - 1] = known((ids[at - 1], ids[at]), NO_MERGE)
            if at < len(ranks):
                ranks[at] = known((ids[at], ids[at + 1]), NO_MERGE)
        return ids

    def encode_piece(self, data: bytes) -> list[int]:
        return self.merge(data) if len(data) <= SHORT_PIECE else list(self.stream(data))

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these tokens again."""
        pair = (left, right)
        if pair not in self._pairs:
            if len(self._pairs) >= REMEMBERED_PIECES:
                self._pairs.clear()
            self._pairs[pair] = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
        return self._pairs[pair]

    def stream(self, data) -> Iterator[int]:
        """Ids of a stream of bytes, each emitted once nothing that follows can change it."""
        if self._endings is None:
            self._endings = {token[k:] for token in self.id_of for k in range(len(token))}
        recent = b""  # the bytes whose tokens are not final
        ends: list[tuple[int, int]] = [(0, -1)]  # by place: where the last token starts, and its id
        before = -1  # the last emitted token

        def path(place: int) -> list[int]:
            """Places where the tokens of a prefix end, the longest prefix first."""
            places = [place]
            while places[-1]:
                places.append(ends[places[-1]][0])
            return places

        for byte in data:
            recent += bytes([byte])
            here, size, found = len(recent), 1, None
            while size <= here and recent[here - size:] in self._endings:
                token = self.id_of.get(recent[here - size:])
                if token is not None:
                    start = here - size
                    left = ends[start][1] if start else before
                    if (left == -1 or self._may_follow(left, token)) and self._is_whole(token):
                        found = (start, token)
                size += 1
            ends.append(found)
            if here >= 4 * self.lookahead:
                shared = set(path(here))
                for place in range(here - self.lookahead, here):
                    shared &= set(path(place))
                final = max(shared)
                if final:
                    yield from (ends[p][1] for p in reversed(path(final)[:-1]))
                    before = ends[final][1]
                    ends = [(0, -1), *((start - final, token) for start, token in ends[final + 1:])]
                    recent = recent[final:]
        yield from (ends[p][1] for p in reversed(path(len(recent))[:-1]))

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own bytes merge into it."""
        pair = (token, -1)
        if pair not in self._pairs:
            self._pairs[pair] = self.merge(self.bytes_of[token]) == [token]
        return self._pairs[pair]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not UNCOMMON.search(text):
            return COMMON_PIECES.findall(text)
        if not UNASSIGNED.search(text):
            return PIECES.findall(text)
        from tokenizers import pre_tokenizers

        splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        return [text[start:end] for _, (start, end) in splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed little-endian unsigned 32-bit integers."""
        ids = self.piece_ids.__getitem__
        if not self.added or not any(token in text for token in self.added):
            return b"".join(map(ids, self._pieces(text)))
        return b"".join(
            self.added[part] if k % 2 else b"".join(map(ids, self._pieces(part)))
            for k, part in enumerate(self.split_added.split(text))
        )

    def decode(self, packed: bytes) -> Iterator[str]:
        """The text of packed ids, in parts; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(packed), 4 * IDS_PER_STEP):
            step = packed[at:at + 4 * IDS_PER_STEP]
            yield decoder.decode(b"".join(map(self.bytes_of.__getitem__, memoryview(step).cast("I"))))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_bpe(source: str) -> ByteBpe:
    """The encoder for a tokenizer file's content, built once in each Python process."""
    return ByteBpe(source)


def _converted(df: DataFrame, column: str, result: T.StructField, convert) -> DataFrame:
    """``df`` with its binary or text ``column`` replaced, a few rows at a time."""
    schema = T.StructType([f for f in df.schema if f.name != column] + [result])
    kind = pa.large_binary() if isinstance(result.dataType, T.BinaryType) else pa.large_string()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in source:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                place = batch.schema.get_field_index(column)
                others = [k for k in range(batch.num_columns) if k != place]
                values = pa.array([convert(v) for v in batch.column(place).to_pylist()], kind)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k) for k in others), values.cast(pa.binary() if kind == pa.large_binary() else pa.string())],
                    names=[f.name for f in schema],
                )

    return df.mapInArrow(batches, schema)


def encode_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """The id and ``token_ids`` of every row: packed little-endian unsigned 32-bit integers.

    Special tokens spelled out in a text are encoded as such, and none are added.
    ``tokenizer`` is the path of a tokenizer file that the calling process can read.
    """
    source = tokenizer_json(tokenizer)
    texts = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("token_ids"))
    return _converted(texts, "token_ids", T.StructField("token_ids", T.BinaryType()), lambda text: load_bpe(source).encode(text))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with its ``token_ids`` replaced by the ``decoded`` text; NULL ids give NULL."""
    source = tokenizer_json(tokenizer)
    return _converted(
        encoded, "token_ids", T.StructField("decoded", T.StringType()),
        lambda ids: None if ids is None else "".join(load_bpe(source).decode(ids)),
    )
