"""Corpus operators on small rows, against plain Python or an exact round trip.

All texts, chat turns and pages here are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

import corpus_pipeline
from tablewright.llm import (
    bpe, conversations, exact_duplicates, license_scan, line_duplicates, near_duplicates, packing,
    page_text, quality_rules,
)

SCHEMA = "doc_id bigint, text string, body string, id string, row int"
LONG = " ".join(f"w{k}" for k in range(9000))
PASSAGE = " ".join(f"part{k}" for k in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and very long texts, copies, near copies, clashing column names."""
    texts = {1: None, 2: "", 3: " \n\t", 4: "One two", 5: LONG, 6: LONG.upper(), 7: LONG + " more", 8: PASSAGE, 9: PASSAGE + " end",
             10: PASSAGE + "\nown line of this one", 11: "É é " + PASSAGE, 12: "repeat me " * 40}
    rows = [(i, t, "body", "id", 1) for i, t in texts.items()] + [(4, "One two", "body", "id", 1), (None, "no id here", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_ledger_counts_repeated_windows(docs, empty):
    rows = {r.doc_id: r for r in quality_rules.build_ledger(docs).collect()}
    assert (rows[12].n_words, rows[12].n_repeat_words, rows[5].n_repeat_words, rows[1].n_words) == (80, 80, 0, 0)
    assert rows[12].failed_bits & quality_rules.BITS["repeated_windows"]
    kept = quality_rules.filter_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {5, 6, 7, 8, 9, 10, 11}
    assert quality_rules.build_ledger(empty).count() == 0
    report = {r.rule: r for r in quality_rules.rule_ablation(quality_rules.build_ledger(docs), quality_rules.BASE_POLICY).collect()}
    assert (report["repeated_windows"].n_failed, report["repeated_windows"].n_rescued) == (1, 1)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, empty, keep, best):
    rows = exact_duplicates.find_exact_duplicates(docs, keep=keep).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].keep_id == by_id[6].keep_id == best(5, 6)
    assert by_id[1].keep_id == best(1, 2) and by_id[1].group_size == 2
    assert by_id[5].text_sha256 == hashlib.sha256(LONG.encode()).hexdigest()
    assert sum(r.kept for r in rows if r.doc_id == 4) == 1
    assert exact_duplicates.find_exact_duplicates(empty).count() == 0


def test_near_duplicates_match_brute_force(spark, docs, empty):
    rows = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs, words=3, percent=85).collect()}
    assert [rows[i].component_id for i in (1, 2, 3, 5, 6, 7, 8, 9)] == [1, 2, 3, 5, 5, 5, 8, 8]
    assert (rows[3].n_shingles, rows[4].n_shingles) == (0, 1)
    assert near_duplicates.find_near_duplicates(empty).count() == 0
    rng = random.Random(5)
    texts = [[str(rng.randrange(10**6)) for _ in range(80)]]
    for _ in range(150):
        copy = list(rng.choice(texts))
        copy[rng.randrange(80)] = str(rng.randrange(10**6))
        texts.append(copy)
    sets = [{tuple(t[k:k + 3]) for k in range(78)} for t in texts]
    parent = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(made, words=3, percent=85).collect()}
    assert got == dict(enumerate(parent))


def test_repeated_lines_are_dropped_once(docs, empty):
    rows = {r.doc_id: r for r in line_duplicates.drop_duplicate_lines(docs).collect()}
    assert rows[8].text == PASSAGE and rows[9].text == "" and rows[10].text == "own line of this one"
    assert rows[1].text is None and rows[4].text == "One two"
    assert line_duplicates.drop_duplicate_lines(empty).count() == 0


def test_similar_lines_are_found_among_many_of_one_template(spark):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    template = letters(300)
    lines = [template + own + letters(16) for own in (letters(25) for _ in range(150)) for _ in range(2)]
    sets = [{line[k:k + 9] for k in range(len(line) - 8)} for line in lines]
    similar = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 80 * len(a | b)}
    assert similar == {(i, i + 1) for i in range(0, 300, 2)}
    made = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc.id for r in line_duplicates.find_duplicate_lines(made).collect()} == {j for _, j in similar}


def test_short_lines_repeat_exactly(spark):
    texts = ["All rights reserved.\n\nYes.", "Yes.\n\nall  rights reserved.\nNo.", "好的。\nNo!", "好的。"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in line_duplicates.drop_duplicate_lines(made).collect()}
    assert rows == {0: texts[0], 1: "\nNo.", 2: texts[2], 3: ""}


def test_encoding_equals_the_library_and_decodes_back(docs, empty):
    from tokenizers import Tokenizer

    import os

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = bpe.load_bpe(bpe.tokenizer_json())
    for text in ("", " a  b\n\n", "<|endoftext|>x", "ab" * 900, "é漢՘字" * 60, " " * 700, "it's we'll 12 !!"):
        ids = list(memoryview(own.encode(text)).cast("I"))
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(own.encode(text))) == text
    decoded = {r.doc_id: r.decoded for r in bpe.decode_documents(bpe.encode_documents(docs)).collect()}
    assert decoded[11] == "É é " + PASSAGE and decoded[1] == ""
    assert bpe.encode_documents(empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = packing.pack_documents(docs, capacity=64).collect()
    own, sequences, lengths = bpe.load_bpe(bpe.tokenizer_json()), defaultdict(list), defaultdict(int)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
        if r.doc_id == 7:
            ids = own.encode(LONG + " more") + (2).to_bytes(4, "little")
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start:4 * (r.start + r.length)])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert lengths[1] == 1 and lengths[5] == len(own.encode(LONG)) // 4 + 1
    assert packing.pack_documents(empty).count() == 0


def test_snapshots_of_longer_conversations_are_dropped(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|im_end|>"), (3, 0, "user", "hi"),
             (3, 1, "assistant", "yes <|im_end|>"), (4, 0, None, None), (4, 0, None, None)]
    made = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    rows = {r.conv_id: r for r in conversations.render_conversations(made).collect()}
    assert set(rows) == {2, 4} and rows[2].n_snapshots == 2
    assert rows[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes < |im_end|><|im_end|>"
    assert conversations.render_conversations(made.limit(0)).count() == 0


def test_turns_without_a_conversation_stand_alone(spark):
    turns = [(None, 0, "user", "one"), (None, 1, "user", "two"), (None, 7, "user", "two"), (1, 0, "user", "three")]
    made = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    rows = conversations.render_conversations(made).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.n_snapshots, r.text[17:-10]) for r in rows) == [
        (0, 1, 1, "one"), (0, 1, 2, "two"), (1, 1, 1, "three")
    ]


def test_license_notices_and_their_differences(spark, empty):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 2.1.", "No word of it.", None]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(made).collect()}
    assert set(rows) == {0, 1} and (rows[0].license, rows[0].first_line, rows[0].missing_words) == ("MIT", 1, [])
    assert rows[1].license == "Apache-2.0" and rows[1].added_words == ["2.1"]
    assert license_scan.scan_licenses(empty).count() == 0


def test_full_license_texts_are_found_whole():
    for name, text in license_scan.templates()[len(license_scan.NOTICES):]:
        lines = ["Some prose of another kind stands here.", *text.strip().split("\n"), "And more of it follows after the end."]
        blocks = list(license_scan.find_blocks(lines))
        longest = max(blocks, key=lambda b: b[1] - b[0])
        assert longest[1] - longest[0] > 0.8 * len(lines) and license_scan.identify("\n".join(lines[slice(*longest)]))[0] == name
        assert license_scan.identify(" ".join(text.split()))[0] == name
    # A made-up change of terms on a line without a keyword.
    changed = dict(license_scan.templates())["MIT"].replace("and/or sell\n", "but never sell\n")
    (start, end), = license_scan.find_blocks(changed.split("\n"))
    name, _, _, missing, added = license_scan.identify("\n".join(changed.split("\n")[start:end]))
    assert name == "MIT" and missing == ["and", "or"] and added == ["but", "never"]


def test_article_text_is_taken_from_pages(spark):
    page = ("<body><nav><a>Home</a></nav><div class='ad'>Buy now.</div><article><h1>A &amp; B</h1><p>First\n part of it.<p>Short."
            "</article><footer>Rights reserved.</footer>")
    made = spark.createDataFrame([(1, page, "u"), (2, None, None), (3, "<p", "u")], "page_id bigint, html string, url string")
    rows = {r.page_id: r.text for r in page_text.extract_pages(made).collect()}
    assert rows[1] == "A & B\nFirst part of it.\nShort." and rows[2] == ""
    assert page_text.extract_pages(made.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, empty):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {5, 8, 10}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_bands_are_sized_for_the_threshold():
    for percent in (70, 80, 85, 95):
        rows = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_duplicates.SLOTS // rows) <= 1 / 90_000


def test_repeated_ids_lose_only_copies(spark):
    made = spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, PASSAGE + " end"), (2, LONG)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, made, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, PASSAGE), (2, LONG)]
