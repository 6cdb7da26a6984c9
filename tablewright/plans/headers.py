"""Ownership-notice jobs over the source-files table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import corpus as C
from tablewright.session import fresh_folder
from tablewright.sources.corpus import write_file_corpus
from tablewright.sources.tables import read_table

# The notice every source file and notebook should carry.
NOTICE = "Property of the analytics team. Internal use only; do not distribute."
# Notices that files may still carry from earlier times.
OUTDATED_NOTICES = ("Property of the analytics team.",)


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route ('text', 'notebook', 'skip') and comment style of every source file."""
    files = read_table(spark, tables_dir, "source_files")
    return C.classify_files(files).select("path", "route", "style")


def stamp_header(spark: SparkSession, tables_dir: str, notice: str = NOTICE) -> DataFrame:
    """Prepend the notice comment to text files that do not start with it."""
    routed = C.classify_files(read_table(spark, tables_dir, "source_files"))
    return C.stamp_header(routed.where(F.col("route") == "text"), notice)


def stamp_notebook_metadata(spark: SparkSession, tables_dir: str, notice: str = NOTICE) -> DataFrame:
    """Record the notice in notebook metadata unless a license entry exists."""
    routed = C.classify_files(read_table(spark, tables_dir, "source_files"))
    return C.stamp_notebook_metadata(routed.where(F.col("route") == "notebook"), notice)


def stamp_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 notice: str = NOTICE) -> DataFrame:
    """Stamp every file, write the stamped table keyed by path, and return it as written."""
    stamped = C.stamp_corpus(read_table(spark, tables_dir, "source_files"), notice)
    path = out_dir or fresh_folder(spark, "stamp_corpus")
    stamped.write.mode("errorifexists").parquet(path)
    return spark.read.schema("path string, content string, status string").parquet(path)


def notice_header_update(spark: SparkSession, tables_dir: str, out_dir: str | None = None, notice: str = NOTICE,
                         outdated: tuple[str, ...] = OUTDATED_NOTICES) -> DataFrame:
    """Replace outdated notice headers of text files by the current one, and report the status of every file.

    Changed files are written under their paths in ``<out_dir>/files``, the
    report with all contents as a table in ``<out_dir>/report``.
    """
    routed = C.classify_files(read_table(spark, tables_dir, "source_files")).where(F.col("route") == "text")
    path = out_dir or fresh_folder(spark, "notice_header_update")
    C.update_headers(routed, notice, outdated).write.mode("errorifexists").parquet(f"{path}/report")
    report = spark.read.schema("path string, content string, status string").parquet(f"{path}/report")
    write_file_corpus(report, f"{path}/files")
    return report
