"""Licence notices in texts, found by how well a template compresses them.

Lines that speak of a licence start a block, which grows over the lines around
them that are worded like a full licence text, a few changed lines in between
included. The block is compressed once alone and once with each template, a full
text or a short notice, as a raw zstandard dictionary. Templates are compared in
the order of their savings; of those that hold most of the block's words in
order, the one that differs from it in the fewest words names the licence.

Defined results: a text without such a block, empty or NULL, gives no row. Every
block gives one row, a block that no template explains included, with NULL as
its licence. Repeated rows give their rows again. An empty table gives an empty
result. Only the id and text columns are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from importlib.resources import files

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

MENTION = r"(?i)licen[sc]ed?\b|copyright|permission is hereby granted|redistribution and use|spdx-"
# Up to so many lines and words of other wording lie between two lines of one licence text.
GAP_LINES, GAP_WORDS = 2, 30
# Short standard notices by SPDX identifier; the full texts are in the folder ``licenses``.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a copy of "
    "this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: you can "
    "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License. Redistribution and use in source and binary forms, with or without "
    "modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License. Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. "
    "Licensed under CC BY-NC 4.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "ISC": "Released under the ISC License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3. This library is free software: you can "
    "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}
RESULT = (
    "first_line int, n_lines int, license string, saved_share double, matched_share double, "
    "missing_words array<string>, added_words array<string>, block string"
)


def _words(text: str) -> list[str]:
    return re.findall(r"[\w.-]*\w", text.lower())


@lru_cache(maxsize=1)
def templates() -> list[tuple[str, str]]:
    """SPDX identifier and wording of all short notices and full texts."""
    texts = sorted((f for f in files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [*NOTICES.items(), *((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)]


@lru_cache(maxsize=1)
def _compressors() -> list[zstandard.ZstdCompressor]:
    raw = zstandard.DICT_TYPE_RAWCONTENT
    dictionaries = [zstandard.ZstdCompressionDict(" ".join(text.lower().split()).encode(), dict_type=raw) for _, text in templates()]
    for dictionary in dictionaries:
        dictionary.precompute_compress(level=19)
    return [zstandard.ZstdCompressor(level=19, dict_data=d) for d in dictionaries]


@lru_cache(maxsize=1)
def _template_words() -> list[tuple[list[str], Counter]]:
    return [(words, Counter(words)) for words in (_words(text) for _, text in templates())]


def _runs(words: list[str]) -> list[tuple[str, ...]]:
    return list(zip(words, words[1:], words[2:]))


@lru_cache(maxsize=1)
def _wording() -> frozenset[tuple[str, ...]]:
    """All runs of three words in full texts."""
    return frozenset(run for (words, _) in _template_words()[len(NOTICES):] for run in _runs(words))


@lru_cache(maxsize=10_000)
def identify(block: str, least_match: float = 0.8) -> tuple:
    """(licence or None, share saved, share matched, missing words, added words) of one block.

    A template is confirmed if ``least_match`` of the block's words stand in it in order.
    """
    data = " ".join(block.lower().split()).encode()
    alone = len(zstandard.ZstdCompressor(level=19).compress(data))
    saved = [1 - len(c.compress(data)) / alone for c in _compressors()]
    words, best, fewest = _words(block), (None, max(saved), 0.0, [], []), None
    held = Counter(words)
    for k in sorted(range(len(saved)), key=lambda k: -saved[k]):
        template, counts = _template_words()[k]
        # No order of the words can match more than both have in common.
        if not words or (held & counts).total() < least_match * len(words):
            continue
        runs = [m for m in SequenceMatcher(None, template, words, autojunk=False).get_matching_blocks() if m.size]
        matched = sum(m.size for m in runs) / len(words)
        if matched < least_match:
            continue
        span, kept = range(runs[0].a, runs[-1].a + runs[-1].size), {m.a + i for m in runs for i in range(m.size)}
        found = {m.b + i for m in runs for i in range(m.size)}
        missing = [template[i] for i in span if i not in kept]
        added = [w for i, w in enumerate(words) if i not in found]
        changes = len(missing) + len(added)
        if len(missing) <= len(words) * (1 - least_match) and (fewest is None or changes < fewest):
            best, fewest = (templates()[k][0], saved[k], matched, missing, added), changes
            if not changes:
                break
    return best


def find_blocks(lines: list[str]) -> Iterator[tuple[int, int]]:
    """First line and end of every block."""
    mention, end = re.compile(MENTION), 0

    def reach(at: int, step: int, limit: int) -> int:
        last, k, others, n_words = at, at + step, 0, 0
        while k != limit and others <= GAP_LINES and n_words <= GAP_WORDS:
            words = _words(lines[k])
            runs = _runs(words)
            if (k == last + step and mention.search(lines[k])) or (runs and 2 * sum(r in _wording() for r in runs) >= len(runs)):
                last, others, n_words = k, 0, 0
            elif words:
                others, n_words = others + 1, n_words + len(words)
            k += step
        # The last words of a wrapped text can be too few for a run.
        rest = last + step
        if step > 0 and last > at and rest < limit and 0 < len(_words(lines[rest])) < 3:
            last = rest
        return last

    for k, line in enumerate(lines):
        if k >= end and mention.search(line):
            start, end = reach(k, -1, end - 1), reach(k, 1, len(lines)) + 1
            yield start, end


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per block of lines that speak of a licence; see ``RESULT`` for its columns."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch[id_col], batch["text"]):
                lines = text.split("\n")
                for start, end in find_blocks(lines):
                    notice = "\n".join(lines[start:end])
                    rows.append((doc, start, end - start, *identify(notice), notice))
            yield pd.DataFrame(rows, columns=[id_col, *(c.split()[0] for c in RESULT.split(", "))])

    texts = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text")).where(F.col("text").rlike(MENTION))
    return texts.mapInPandas(scan, f"`{id_col}` {id_type}, {RESULT}")
