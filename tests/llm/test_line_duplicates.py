"""Repeated lines against plain Python. All lines are made up for the tests."""

import random

import pyarrow as pa

from tablewright.llm import line_duplicates


def test_short_lines_with_one_change_are_found(spark):
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    # The second line of a pair adds up to eight letters at the end of 40: at least 80% of the shingles agree.
    firsts = [letters(40) for _ in range(400)]
    lines = firsts + [line + letters(rng.randint(1, 8)) for line in firsts]
    made = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    assert {r.doc.id for r in line_duplicates.find_duplicate_lines(made).collect()} == set(range(400, 800))


def test_white_space_and_case_do_not_part_equal_lines(spark):
    texts = ["One two three", "one\ttwo  three", " ONE two three \r", "one twothree"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in line_duplicates.drop_duplicate_lines(made).collect()}
    assert kept == {0: texts[0], 1: "", 2: "", 3: texts[3]}


def test_lines_of_few_documents_are_held_at_once(monkeypatch):
    monkeypatch.setattr(line_duplicates, "STEP_ROWS", 10)
    texts = [f"line {i}\n\nline {i} again" for i in range(95)]
    whole = pa.RecordBatch.from_arrays([pa.array(range(95)), pa.array(texts)], names=["doc", "text"])
    steps = [part.to_pydict() for part in line_duplicates._numbered(iter([whole]))]
    assert max(len(part["doc"]) for part in steps) == 20
    assert [(doc, no) for part in steps for doc, no in zip(part["doc"], part["line_no"])] == [(i, no) for i in range(95) for no in (0, 2)]
