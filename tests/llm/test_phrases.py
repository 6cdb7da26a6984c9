"""Mined phrases against a plain count of every run of words. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablewright.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, rank string, n string"


def plain_count(rows, least, top):
    words, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            for size in (1, 2, 3):
                found[lang].update(tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        listed = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and phrase in (other[:2], other[1:]) and 2 * b >= a for other, b in frequent.items()):
                continue
            score, cut = min((10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            listed.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    common = [f"w{k}" for k in range(12)] + ["É", "é", "New", "new", "x\u00a0y", "\x1c"]
    rows = []
    for k in range(150):
        words = draw.choices(common, weights=range(len(common), 0, -1), k=draw.randrange(40))
        rows.append((["en", "fr", None, "und"][k % 4], "".join(w + draw.choice([" ", " ", " ", "\t ", ", ", "\r\n", "."]) for w in words)))
    return rows + [("en", None), ("en", ""), ("de", " .,"), ("en", "New York City " * 3000), ("fr", "a b c. " * 12), ("fr", "a b " * 9)] + rows[:5]


@pytest.mark.parametrize("block_bytes, tile", [(4 << 20, 512), (200, 4)])
def test_phrases_match_a_plain_count(spark, texts, monkeypatch, block_bytes, tile):
    blocks = phrases._blocks

    def small_blocks(batches):
        phrases.BLOCK_BYTES = block_bytes
        return blocks(batches)

    monkeypatch.setattr(phrases, "_blocks", small_blocks)
    monkeypatch.setattr(phrases, "TILE", tile)
    docs = spark.createDataFrame([(k, text, lang, "r", "n") for k, (lang, text) in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(docs, top=40).collect())) == plain_count(texts, 10, 40)


def test_tables_without_phrases(spark):
    for rows in ([], [(1, None, None, "r", "n")], [(1, "one two three", "en", "r", "n")]):
        assert phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    first, second = (np.minimum(draw.zipf(1.3, 60000), 5000) - 1 for _ in range(2))
    a, b, n = phrases.count_pairs(first, second)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(first.tolist(), second.tolist()))
    dense = Counter(zip((first // phrases.TILE).tolist(), (second // phrases.TILE).tolist()))
    assert max(dense.values()) >= phrases.DENSE > min(dense.values())


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(10**13 - 1, 10**13, 10**13 + 7), (3, 7, 11), (10, 10, 10)]
    found = spark.createDataFrame(counts, "a bigint, l bigint, r bigint").select(phrases._score("a", "l", "r")).collect()
    assert [r[0] for r in found] == [10**6 * a * a // (left * right) for a, left, right in counts]


def test_longer_phrases_build_on_shorter_ones(spark):
    docs = spark.createDataFrame([(1, "a b c d. b c d " * 12, "en", "r", "n")], SCHEMA)
    _, longer = phrases.count_phrases(docs, longest=4)
    # The end of one repeat and the start of the next form phrases too, 11 times.
    assert [sorted(r.total for r in found.collect()) for found in longer] == [[11, 12, 24, 24], [11, 11, 12, 24], [11, 11, 11, 12]]
