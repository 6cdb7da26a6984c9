"""Outdated notice headers are replaced, however many are stacked. All files are made up for the tests."""

import os

from tablewright.operators.corpus import stamp_header, update_headers
from tablewright.plans import headers as H

NEW, OLD = "Owned by (us) $1 \\d.", "Owned by."
FILES = {
    "plain": ("#", "x = 1\r\n", "stamped", "x = 1\r\n"),
    "empty": ("#", "", "stamped", ""),
    "current": ("//", f"// {NEW}\ncode", "unchanged", "code"),
    "old": ("--", f"-- {OLD}\nselect 1", "updated", "select 1"),
    "stacked": ("<!--", f"<!-- {NEW} -->\n<!-- {OLD} -->\n<!-- {NEW} -->\n<p>", "updated", "<p>"),
    "doubled": ("#", f"# {NEW}\n# {NEW}\n", "updated", ""),
    "many": ("/*", f"/* {OLD} */\n" * 20000 + "a {}", "updated", "a {}"),
    "below": ("#", f"﻿#!/bin/sh\n# {OLD}\n", "stamped", f"﻿#!/bin/sh\n# {OLD}\n"),
    "other style": ("#", f"// {OLD}\n", "stamped", f"// {OLD}\n"),
    "no newline": ("#", f"# {OLD}", "stamped", f"# {OLD}"),
}
HEADS = {"<!--": f"<!-- {NEW} -->\n", "/*": f"/* {NEW} */\n"}


def test_headers_are_replaced_once(spark):
    files = spark.createDataFrame([(path, text, style) for path, (style, text, *_) in FILES.items()], "path string, content string, style string")
    updated = update_headers(files, NEW, [OLD])
    found = {r.path: (r.content, r.status) for r in updated.collect()}
    assert found == {path: (HEADS.get(style, f"{style} {NEW}\n") + rest, status) for path, (style, _, status, rest) in FILES.items()}
    again = update_headers(updated.join(files.select("path", "style"), "path"), NEW, [OLD])
    assert {r.status for r in again.collect()} == {"unchanged"}
    stamped = stamp_header(files, NEW).join(files.select("path", "style"), "path")
    assert {r.path: r.content for r in update_headers(stamped, NEW, [OLD]).collect()} == {path: text for path, (text, _) in found.items()}


def test_files_without_header_form_or_content_are_errors(spark):
    files = spark.createDataFrame([("a.vb", "x", "'"), ("b.py", None, "#")], "path string, content string, style string")
    assert [tuple(r) for r in update_headers(files, NEW, [OLD]).collect()] == [("a.vb", "x", "error"), ("b.py", None, "error")]


def test_changed_files_are_written_back(spark, small_dir, scratch_dir):
    report = H.notice_header_update(spark, small_dir, out_dir=scratch_dir).collect()
    for r in report:
        path = os.path.join(scratch_dir, "files", r.path)
        assert os.path.exists(path) == (r.status in ("updated", "stamped"))
        if os.path.exists(path):
            with open(path, encoding="utf-8", newline="") as f:
                assert f.read() == r.content
