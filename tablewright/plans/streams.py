"""Jobs that keep the weekly impressions table current as delivery rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import fresh_folder
from tablewright.sources.tables import read_table
from tablewright.streaming import weekly as W

# Rows loaded at or after this instant are treated as the late batch.
LATE_CUTOFF = "2024-07-01T00:00:00Z"


def weekly_impressions_stream(spark: SparkSession, tables_dir: str, result_root: str | None = None) -> DataFrame:
    """Stream the delivery table, a file or a folder of files, into the weekly table and return it."""
    root = result_root or fresh_folder(spark, "weekly_impressions_stream")
    # As a pattern, the path may name a single file too.
    query = W.start_weekly_stream(spark, f"{tables_dir}/ad_delivery[.]parquet", root)
    query.awaitTermination()
    return W.read_weekly_stream(spark, root)


def weekly_impressions_late_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                                   cutoff: str = LATE_CUTOFF, batch_id: str = "late-2024-07-01") -> DataFrame:
    """Publish the weekly table from rows loaded before the cutoff, merge the late rows, return it."""
    root = table_root or fresh_folder(spark, "weekly_impressions_late_upsert")
    delivery = read_table(spark, tables_dir, "ad_delivery")
    W.publish_base_table(W.late_rows_extract(delivery, cutoff, after=False), root)
    W.apply_late_batch(W.late_rows_extract(delivery, cutoff, after=True), root, batch_id)
    return W.read_table_version(spark, root)
