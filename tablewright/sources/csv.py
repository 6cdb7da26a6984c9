"""Headed delimited-text sources and sinks.

Spark's CSV defaults differ from spreadsheet tools in three ways that
matter for hand-maintained mapping files: it escapes quotes with a
backslash, trims values when writing, and keeps tokens such as ``NA``. The
options here double quotes, keep whitespace and treat the usual missing
tokens as NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.clean import q, trimmed_names

# Tokens a spreadsheet tool reads as missing in a text file.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}

# A file with line breaks inside cells is read by one task, so none grows without bound.
FILE_ROWS = 250_000


def null_missing_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Turn whole-cell missing tokens in text columns into NULL."""
    toks = list(tokens)
    targets = set(columns) if columns is not None else None
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and (targets is None or f.name in targets):
            out.append(F.when(q(f.name).isin(toks), F.lit(None).cast("string")).otherwise(q(f.name)).alias(f.name))
        else:
            out.append(q(f.name))
    return df.select(*out)


# Never equal to a field's text: lets a quoted empty field ("") read as ''
# while an unquoted empty field still reads as NULL.
_NO_NULL_TOKEN = "\u0000\u0001"


def _whole_lines(spark: SparkSession, path: str) -> bool:
    """True when every line of the files is a row of its own, so that they can be split between tasks.

    A cell with a line break leaves a line with an odd number of quotes. Blank
    lines and carriage returns also count as breaks, as a split reader treats them
    differently.
    """
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | line.contains("\r") | (F.trim(line) == "")
    return not spark.read.text(path, lineSep="\n").agg(F.bool_or(broken)).first()[0]


def _reader(spark: SparkSession, encoding: str | None = None, keep_empty_strings: bool = False):
    r = spark.read.options(**_READ_OPTIONS)
    if encoding:
        r = r.option("encoding", encoding)
    if keep_empty_strings:
        r = r.option("nullValue", _NO_NULL_TOKEN)
    return r


def scan_csv_strings(spark: SparkSession, path: str, encoding: str | None = None,
                     keep_empty_strings: bool = False) -> DataFrame:
    """Read a headed file with every column as text; an empty field is NULL.

    With ``keep_empty_strings`` a quoted empty field (as this library writes
    an empty string) reads back as '' instead of NULL. Large files are split
    between tasks unless a cell has a line break.
    """
    reader = _reader(spark, encoding, keep_empty_strings).option("inferSchema", "false")
    if encoding is None and _whole_lines(spark, path):
        reader = reader.option("multiLine", "false")
    return reader.csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             text_columns: Sequence[str] = (), encoding: str | None = None,
             keep_empty_strings: bool = False, overrides: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Read a headed file, inferring column types unless a schema is given.

    ``text_columns`` are kept as text even when their values look numeric
    (codes with leading zeros, masks); ``overrides`` pins other columns to a
    type (such as BIGINT for a key that joins a BIGINT column); the rest take
    Spark's inferred types.
    """
    if schema is None:
        inferred = _reader(spark, encoding).option("inferSchema", "true").csv(path).schema
        keep = set(text_columns)
        pinned = dict(overrides or {})
        schema = T.StructType(
            [
                T.StructField(
                    f.name, T.StringType() if f.name in keep else pinned.get(f.name, f.dataType), True
                )
                for f in inferred.fields
            ]
        )
    return _reader(spark, encoding, keep_empty_strings).schema(schema).csv(path)


class UnexpectedHeader(ValueError):
    """Raised when a delivered file lacks an expected column."""


def scan_delivered_csv(spark: SparkSession, path: str, expected: Sequence[str], tokens: Iterable[str] = MISSING_TOKENS,
                       line_breaks: bool = True) -> DataFrame:
    """Read the expected columns of a delivered file as text, with its header checked before any row is parsed.

    Whitespace around header names is no part of them. Names that are equal
    without it (whatever their case) and missing columns are errors, instead of
    columns that read as another one or as NULL; so is a part file with another
    header. A cell whose whole text, padding included, is a missing-value token is
    NULL. Without ``line_breaks`` inside cells a large file is read in parallel.
    """
    reader = _reader(spark).option("multiLine", str(line_breaks).lower())
    first = reader.option("header", "false").csv(path).first()
    if first is None:
        raise UnexpectedHeader(f"no header in {path}")
    delivered = ["" if name is None else name for name in first]
    named = trimmed_names(delivered)
    missing = [c for c in expected if c not in named]
    if missing:
        raise UnexpectedHeader(f"{path} lacks {missing}; it has {named}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in delivered])
    rows = reader.option("header", "true").option("enforceSchema", "false").schema(schema).csv(path)
    return null_missing_tokens(rows.toDF(*named).select(*[q(c) for c in expected]), tokens)


def scan_csv_encoded(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                     missing_tokens: Iterable[str] | None = MISSING_TOKENS) -> DataFrame:
    """Read a headed text file in a given encoding, all columns as text.

    Spark accepts ``ISO-8859-1`` but not the alias ``latin-1``. Whole-cell
    missing tokens become NULL unless ``missing_tokens`` is None.
    """
    df = scan_csv_strings(spark, path, encoding=encoding)
    return df if missing_tokens is None else null_missing_tokens(df, missing_tokens)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists", encoding: str | None = None,
             single_file: bool = False) -> str:
    """Write a headed text table (a folder of part files) and return its path.

    Quotes are doubled, values are not trimmed and NULL is an empty field.
    ``single_file`` coalesces to one part, for small human-facing reports only.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=0 if single_file else FILE_ROWS)
    if encoding:
        w = w.option("encoding", encoding)
    w.csv(path)
    return path


def retype_via_csv(df: DataFrame, path: str, text_columns: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as headed text, then read it back with inferred types.

    ``text_columns`` stay text so that values such as masks keep their
    leading zeros and exact spelling.
    """
    spark = df.sparkSession
    sink_csv(df, path)
    return scan_csv(spark, path, text_columns=text_columns, keep_empty_strings=True)
