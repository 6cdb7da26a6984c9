"""Incrementally maintained weekly impressions.

Two ways to keep the weekly table current as delivery rows keep arriving,
including rows that arrive weeks late:

* :func:`start_weekly_stream` runs a Structured Streaming query over a
  folder where delivery files land. Each micro-batch is aggregated on its
  own and written as one partial-sum folder keyed by the batch id, so no
  state store grows with the number of weeks and no row is ever dropped
  for lateness. The streaming checkpoint pins each batch's input files; a
  batch replayed after a failure writes an attempt for the same batch id,
  and readers use one complete attempt per batch, so nothing is lost or
  counted twice. :func:`read_weekly_stream` sums the partials.
* :func:`apply_late_batch` merges an aggregated batch of late rows into a
  published table by key, as a new table version; a batch id already
  applied is skipped.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.clean import q
from tablewright.operators.delivery import delivery_period_rows, sum_by_dimensions
from tablewright.session import fresh_folder, list_folders
from tablewright.sources.publish import completed_copy, publish_once
from tablewright.sources.tables import AD_DELIVERY, DELIVERY_DIMENSIONS

WHOLE_SPAN = ("2023-07-03", "2025-06-29")


def start_weekly_stream(spark: SparkSession, source_dir: str, result_root: str, file_glob: str = "*.parquet",
                        start: str = WHOLE_SPAN[0], end: str = WHOLE_SPAN[1],
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the weekly-impressions stream over delivery files landing in ``source_dir``.

    Rows are filtered as the period extract filters them (agency brands,
    allowed buys, weeks inside [start, end]); there is no watermark, so late
    rows always count. With ``available_now`` the query processes what has
    arrived and stops.
    """
    reader = spark.readStream.schema(AD_DELIVERY).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = delivery_period_rows(reader.parquet(source_dir), start, end)
    partials = f"{result_root}/partials"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_once(sum_by_dimensions(batch, DELIVERY_DIMENSIONS), [partials], f"{batch_id:012d}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{result_root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_weekly_stream(spark: SparkSession, result_root: str) -> DataFrame:
    """The current weekly table: partial sums of every committed batch, summed by key."""
    partials = f"{result_root}/partials"
    paths = [p for p in (completed_copy(spark, partials, b) for b in list_folders(spark, partials)) if p]
    if not paths:
        fields = [AD_DELIVERY[c] for c in DELIVERY_DIMENSIONS]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        return spark.createDataFrame([], ddl + ", impressions bigint")
    return sum_by_dimensions(spark.read.parquet(*paths), DELIVERY_DIMENSIONS)


# ----- late-row upsert into a published table --------------------------------

def merge_by_key(table: DataFrame, batch: DataFrame, keys: Sequence[str] = DELIVERY_DIMENSIONS) -> DataFrame:
    """Upsert ``batch`` into ``table`` by key (NULL equals NULL).

    A key present in both gets the sum of both impressions (NULL counts 0;
    NULL only if both are NULL) and ``revised`` TRUE; a batch-only key is
    inserted. One grouped aggregation over the union does the merge, so no
    key can appear twice.
    """
    base = table.select(*[q(k) for k in keys], "impressions", F.lit(1).alias("__in_table"), F.lit(0).alias("__in_batch"))
    new = batch.select(*[q(k) for k in keys], "impressions", F.lit(0).alias("__in_table"), F.lit(1).alias("__in_batch"))
    merged = sum_by_dimensions(base.unionByName(new), keys, impressions=F.sum("impressions"),
                               __t=F.max("__in_table"), __b=F.max("__in_batch"))
    return merged.select(*[q(k) for k in keys], "impressions",
                         ((F.col("__t") == 1) & (F.col("__b") == 1)).alias("revised"))


_VERSION = re.compile(r"^v(\d{8})-(.+)$")


def table_versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, str]]:
    """(version, batch id, complete copy path) of every committed version, oldest first."""
    out = []
    for name in list_folders(spark, f"{table_root}/versions"):
        m = _VERSION.match(name)
        done = completed_copy(spark, f"{table_root}/versions", name) if m else None
        if m and done:
            out.append((int(m.group(1)), m.group(2), done))
    return sorted(out)


def publish_base_table(base: DataFrame, table_root: str) -> None:
    """Publish the initial weekly table as version 0 (skipped if already there)."""
    spark = base.sparkSession
    if not table_versions(spark, table_root):
        publish_once(base.withColumn("revised", F.lit(False)), [f"{table_root}/versions"], "v00000000-base")


def read_table_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest committed version of the weekly table."""
    versions = table_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no published table under {table_root}")
    return spark.read.parquet(versions[-1][2])


def apply_late_batch(batch: DataFrame, table_root: str, batch_id: str,
                     keys: Sequence[str] = DELIVERY_DIMENSIONS) -> bool:
    """Merge an aggregated batch as the next table version; False if ``batch_id`` was applied."""
    spark = batch.sparkSession
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch_id):
        raise ValueError("batch ids are letters, digits, '_', '.' and '-'")
    versions = table_versions(spark, table_root)
    if any(v[1] == batch_id for v in versions):
        return False
    current = spark.read.parquet(versions[-1][2])
    # The merge reads the batch twice, so it is summed up only once.
    folder = fresh_folder(spark, "late_batch")
    batch.write.parquet(folder)
    merged = merge_by_key(current, spark.read.schema(batch.schema).parquet(folder), keys)
    publish_once(merged, [f"{table_root}/versions"], f"v{versions[-1][0] + 1:08d}-{batch_id}")
    return True


def late_rows_extract(delivery: DataFrame, cutoff: str, after: bool, span: tuple[str, str] = WHOLE_SPAN) -> DataFrame:
    """The span's extract over rows loaded before (or from) ``cutoff``, an ISO instant.

    A row without a load time is not known to be late, so it belongs to the
    rows before the cutoff; no row falls in neither part.
    """
    t = F.lit(cutoff).cast("timestamp")
    loaded = F.col("loaded_at")
    rows = delivery.where(loaded >= t) if after else delivery.where((loaded < t) | loaded.isNull())
    return sum_by_dimensions(delivery_period_rows(rows, *span), DELIVERY_DIMENSIONS)


def new_batch_id() -> str:
    return uuid.uuid4().hex
