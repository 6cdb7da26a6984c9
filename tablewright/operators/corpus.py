"""Ownership-notice stamping over a table of source files (path, content).

Files are rows, so a corpus of millions of files is stamped by one
shuffle-free projection; nothing is edited in place. Every file gets a
status: ``stamped``, ``unchanged``, ``skipped`` or ``error``. An error
stays local to its row and never fails the job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File-name suffixes and their line-comment style, in matching order (the
# first suffix that ends the name wins; case-sensitive). A name equal to
# "dockerfile" in any case takes the first entry's style.
COMMENT_STYLES: tuple[tuple[str, str], ...] = (
    (".py", "#"), (".js", "//"), (".jsx", "//"), (".ts", "//"), (".tsx", "//"),
    (".html", "<!--"), (".css", "/*"), (".scss", "/*"),
    (".yaml", "#"), (".yml", "#"), (".sh", "#"), (".bat", "REM"), (".env", "#"),
    (".cs", "//"), (".csproj", "<!--"), (".vb", "'"), ("Dockerfile", "#"),
    (".sql", "--"), (".ps1", "#"), (".config", "<!--"), (".xml", "<!--"),
    (".xaml", "<!--"), (".php", "//"), (".rb", "#"), (".go", "//"),
    (".java", "//"), (".kt", "//"), (".c", "//"), (".cpp", "//"), (".h", "//"),
    (".swift", "//"),
)

# File names never stamped.
SKIPPED_NAMES = ("README.md", "add_license.py")
NOTEBOOK_SUFFIX = ".ipynb"

# Styles with a line form, and the two block forms (opening, closing).
LINE_STYLES = ("#", "//", "--", "REM")
BLOCK_STYLES = {"<!--": "-->", "/*": "*/"}


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def classify_files(files: DataFrame, styles: Sequence[tuple[str, str]] = COMMENT_STYLES,
                   skip: Sequence[str] = SKIPPED_NAMES) -> DataFrame:
    """Add ``route`` ('text', 'notebook' or 'skip') and ``style`` (NULL unless text)."""
    name = file_name(F.col("path"))
    style = F.when(F.lower(name) == "dockerfile", F.lit(styles[0][1]))
    for suffix, s in styles:
        style = style.when(name.endswith(suffix), F.lit(s))
    route = (
        F.when(name.isin(list(skip)), F.lit("skip"))
        .when(name.endswith(NOTEBOOK_SUFFIX), F.lit("notebook"))
        .when(style.isNotNull(), F.lit("text"))
        .otherwise(F.lit("skip"))
    )
    return files.withColumn("route", route).withColumn(
        "style", F.when(F.col("route") == "text", style)
    )


def header_for(style: Column, notice: str) -> Column:
    """The one-line notice comment for a style; NULL when the style has none."""
    expr = F.when(style.isin(list(LINE_STYLES)), F.concat(style, F.lit(f" {notice}\n")))
    for opening, closing in BLOCK_STYLES.items():
        expr = expr.when(style == opening, F.lit(f"{opening} {notice} {closing}\n"))
    return expr


def header_stamp(content: Column, style: Column, notice: str) -> tuple[Column, Column]:
    """(new content, status) of a text file with the given comment style.

    The header goes first, above any shebang or byte-order mark; the rest is
    kept byte for byte. A style with no header form is an error, and so is
    NULL content, which a file that is no valid UTF-8 has.
    """
    header = header_for(style, notice)
    status = (
        F.when(content.isNull() | header.isNull(), F.lit("error"))
        .when(F.startswith(content, header), F.lit("unchanged"))
        .otherwise(F.lit("stamped"))
    )
    return F.when(status == "stamped", F.concat(header, content)).otherwise(content), status


def header_update(content: Column, style: Column, notice: str, outdated: Sequence[str]) -> tuple[Column, Column]:
    """(new content, status) of a text file that should start with one header, the current one.

    All current and outdated headers at the start are taken away, however many
    are stacked, and the current one goes before the rest, which is kept byte for
    byte. The status is ``unchanged``, ``updated`` (headers were there, but not
    just the current one), ``stamped`` (none was there) or ``error`` (no header
    form, or no content).
    """
    header = header_for(style, notice)
    headers = [header_for(style, n) for n in (notice, *outdated)]
    quoted = [F.concat(F.lit(r"\Q"), h, F.lit(r"\E")) for h in headers]
    # A possessive group is matched in a loop, so any number of headers fits.
    rest = F.regexp_replace(content, F.concat(F.lit(r"\A(?:"), F.concat_ws("|", *quoted), F.lit(")*+")), F.lit(""))
    updated = F.concat(header, rest)
    started = F.lit(False)
    for h in headers:
        started = started | F.startswith(content, h)
    status = (
        F.when(content.isNull() | header.isNull(), F.lit("error"))
        .when(content == updated, F.lit("unchanged"))
        .when(started, F.lit("updated"))
        .otherwise(F.lit("stamped"))
    )
    return F.when(status.isin("updated", "stamped"), updated).otherwise(content), status


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


# Numbers are left as text: only their place matters here, and none is too long or too large.
_JSON = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_no_constant)
_JSON_SPACE = re.compile(r"[ \t\n\r]*")


def _object_values(text: str) -> dict[str, tuple[int, Any]]:
    """Where each value of the JSON object that is ``text`` starts, and the value; of equal keys the last counts."""
    def after_space(at: int) -> int:
        return _JSON_SPACE.match(text, at).end()

    found: dict[str, tuple[int, Any]] = {}
    at = after_space(0)
    if text[at:at + 1] != "{":
        raise ValueError("not an object")
    at = after_space(at + 1)
    while text[at:at + 1] != "}" or found:
        if text[at:at + 1] != '"':
            raise ValueError("no key")
        key, at = _JSON.raw_decode(text, at)
        at = after_space(at)
        if text[at:at + 1] != ":":
            raise ValueError("no value")
        start = after_space(at + 1)
        value, at = _JSON.raw_decode(text, start)
        found[key] = (start, value)
        at = after_space(at)
        if text[at:at + 1] == "}":
            break
        if text[at:at + 1] != ",":
            raise ValueError("no comma")
        at = after_space(at + 1)
    if after_space(at + 1) != len(text):
        raise ValueError("text after the object")
    return found


def stamp_notebook(text: str | None, notice: str) -> tuple[str | None, str]:
    """(new content, status) of one notebook: the notice is put into its text as ``metadata.license``.

    Every other character stays, so numbers, repeated keys and layout are as written.
    """
    try:
        found = _object_values(text or "")
    except (ValueError, RecursionError):
        return text, "error"
    entry = f'"license": {json.dumps(notice)}'
    if "metadata" not in found:
        start, value, entry = text.index("{"), found, f'"metadata": {{{entry}}}'
    else:
        start, value = found["metadata"]
    if not isinstance(value, dict):
        return text, "error"
    if value is not found and "license" in value:
        return text, "unchanged"
    return f"{text[:start + 1]}{entry}{', ' if value else ''}{text[start + 1:]}", "stamped"


def notebook_stamp(content: Column, notice: str) -> tuple[Column, Column]:
    """(new content, status) of a notebook given as JSON text.

    Invalid JSON, a top level that is not an object, or a metadata value that is
    not an object is an error. Any existing ``license`` key, even a null one,
    leaves the notebook unchanged. Finding the place for the key takes a JSON
    parser that keeps track of it, so notebooks, and no other rows' contents, go
    through Python in Arrow batches.
    """
    @F.pandas_udf("content string, status string")
    def stamp(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stamp_notebook(text, notice) for text in texts], columns=["content", "status"])

    stamped = stamp(content)
    return stamped["content"], stamped["status"]


def stamp_header(files: DataFrame, notice: str) -> DataFrame:
    """Prepend the notice comment to text files (``path, content, style``) lacking it.

    Returns ``path, content, status``.
    """
    content, status = header_stamp(F.col("content"), F.col("style"), notice)
    return files.select("path", content.alias("content"), status.alias("status"))


def update_headers(files: DataFrame, notice: str, outdated: Sequence[str]) -> DataFrame:
    """Put the current notice in place of current and outdated ones at the start of text files (``path, content, style``).

    Returns ``path, content, status``.
    """
    content, status = header_update(F.col("content"), F.col("style"), notice, outdated)
    return files.select("path", content.alias("content"), status.alias("status"))


def stamp_notebook_metadata(files: DataFrame, notice: str) -> DataFrame:
    """Record the notice as ``metadata.license`` in notebooks lacking the key.

    Returns ``path, content, status``.
    """
    content, status = notebook_stamp(F.col("content"), notice)
    return files.select("path", content.alias("content"), status.alias("status"))


def stamp_corpus(files: DataFrame, notice: str, styles: Sequence[tuple[str, str]] = COMMENT_STYLES,
                 skip: Sequence[str] = SKIPPED_NAMES) -> DataFrame:
    """Stamp every file by its route in one projection: ``path, content, status``."""
    routed = classify_files(files, styles, skip)
    route = F.col("route")
    t_content, t_status = header_stamp(F.col("content"), F.col("style"), notice)
    n_content, n_status = notebook_stamp(F.when(route == "notebook", F.col("content")), notice)
    return routed.select(
        "path",
        F.when(route == "text", t_content).when(route == "notebook", n_content)
        .otherwise(F.col("content")).alias("content"),
        F.when(route == "text", t_status).when(route == "notebook", n_status)
        .otherwise(F.lit("skipped")).alias("status"),
    )
