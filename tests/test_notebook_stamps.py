"""Notebooks keep everything as written but for the added notice. All notebooks are made up for the tests."""

import json
import os

import pytest

from tablewright.operators.corpus import stamp_corpus, stamp_notebook

NOTICE = 'Ours, "not" yours.'
LONG = "123456789012345678901234567890123456789012345"


@pytest.mark.parametrize("text", [
    '{"cells": []}', "{}", " {\n}\n", '{"metadata": {}, "nbformat": 4}', '{"metadata": { "kernel": {"license": 1} } }',
    f'{{"n": {LONG}, "metadata": {{"x": 1e400, "y": 1.10}}}}', '{"a": 1, "a": 2, "cells": [{"metadata": {"license": "x"}}]}',
    '{"metadata": [], "metadata": {"b": "}"}}', '{"\\u006detadata": {"é": "\\ud83d"}}', "{\"x\": " + "9" * 5000 + "}",
])
def test_value_is_the_input_plus_the_notice(text):
    def parsed(t):
        return json.loads(t, parse_int=str, parse_float=str)

    stamped, status = stamp_notebook(text, NOTICE)
    want = parsed(text)
    want["metadata"] = {**want.get("metadata", {}), "license": NOTICE}
    assert status == "stamped" and parsed(stamped) == want
    assert stamp_notebook(stamped, NOTICE) == (stamped, "unchanged")
    # What was there is still there, in one piece before the notice and one after it.
    ahead = len(os.path.commonprefix([text, stamped]))
    assert stamped.endswith(text[ahead:])


@pytest.mark.parametrize("text", [
    None, "", "[]", "1", "null", '{"a": 1', '{"a": 1,}', '{"a" 1}', "{1: 2}", '{"a": NaN}', '{"a": 1} x', '{"metadata": null}', '{"metadata": [1]}',
    "﻿{}", '{"a": "\n"}', '{"a": ' + "[" * 100000,
])
def test_what_is_no_notebook_stays(text):
    assert stamp_notebook(text, NOTICE) == (text, "error")


def test_existing_license_stays():
    for text in ('{"metadata": {"license": null}}', '{"metadata": {"license": "other"}}'):
        assert stamp_notebook(text, NOTICE) == (text, "unchanged")


def test_corpus_with_notebooks_and_code(spark):
    files = spark.createDataFrame([("a.ipynb", "{}"), ("b.py", "x"), ("c.ipynb", "x"), ("d.md", "{}"), ("e.ipynb", None)], "path string, content string")
    found = {r.path: (r.content, r.status) for r in stamp_corpus(files, "N").collect()}
    assert found == {"a.ipynb": ('{"metadata": {"license": "N"}}', "stamped"), "b.py": ("# N\nx", "stamped"), "c.ipynb": ("x", "error"),
                     "d.md": ("{}", "skipped"), "e.ipynb": (None, "error")}
