"""Weekly campaign-impressions jobs and the quality-gated quarterly refresh.

The refresh reads the delivery table once: the period extract is
checkpointed to the shared folder, and every check, report and the
published table are computed from it. Gate decisions need only counts,
gathered in one action per gate.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import delivery as D
from tablewright.operators.clean import replace_value
from tablewright.operators.quality import check_counts
from tablewright.operators.quality import quality_gate as check_gate
from tablewright.operators.relational import hot_keys, preview, profile_columns, sort_by_keys
from tablewright.session import fresh_folder
from tablewright.sources.csv import scan_csv, scan_csv_strings, scan_delivered_csv, sink_csv
from tablewright.sources.publish import publish_once, publish_revision, read_published
from tablewright.functions.text import UNICODE_WHITESPACE, strip_unicode
from tablewright.sources.tables import AD_DELIVERY, CAMPAIGN_HIERARCHY, DELIVERY_DIMENSIONS, HIERARCHY_COLUMNS, read_table
from tablewright.sources.warehouse import scan_query

# Default periods of the stand-alone reports.
EXTRACT_PERIOD = ("2023-07-03", "2023-10-01")
CHECK_PERIOD = ("2024-01-01", "2024-03-31")
FIRST_QUARTER = {"start_date": "2023-07-03", "end_date": "2023-10-01", "refresh_qtr": "FY24Q1"}
REFRESH_PARAMETERS = ("start_date", "end_date", "refresh_qtr")

# Fiscal quarters are 91-day blocks from the first Monday of the fiscal year.
FISCAL_YEAR_START = dt.date(2023, 7, 3)
QUARTER_DAYS = 91


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "ad_delivery"),
        read_table(spark, tables_dir, "brand_map"),
        read_table(spark, tables_dir, "campaign_hierarchy"),
    )


def _clean(spark: SparkSession, tables_dir: str, period=CHECK_PERIOD) -> DataFrame:
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return D.clean_delivery(D.extract_period_impressions(delivery, *period))


def _stored_clean(spark: SparkSession, tables_dir: str, period: tuple[str, str]) -> DataFrame:
    """The cleaned extract, written to the shared folder for steps that read it more than once."""
    clean = _clean(spark, tables_dir, period)
    folder = fresh_folder(spark, "clean_delivery")
    clean.write.parquet(folder)
    return spark.read.schema(clean.schema).parquet(folder)


def _clean_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.clean_brand_map(read_table(spark, tables_dir, "brand_map"))


# ----- stand-alone reports ----------------------------------------------------

def extract_period_impressions(spark: SparkSession, tables_dir: str, start: str = EXTRACT_PERIOD[0],
                               end: str = EXTRACT_PERIOD[1]) -> DataFrame:
    """Agency-brand impressions of one period summed by the 17 dimensions."""
    return D.extract_period_impressions(read_table(spark, tables_dir, "ad_delivery"), start, end)


def clean_delivery(spark: SparkSession, tables_dir: str, start: str = EXTRACT_PERIOD[0],
                   end: str = EXTRACT_PERIOD[1]) -> DataFrame:
    """The period extract with empty rows dropped and text stripped."""
    return _clean(spark, tables_dir, (start, end))


def weekly_brand_impressions(spark: SparkSession, tables_dir: str, start: str = EXTRACT_PERIOD[0],
                             end: str = EXTRACT_PERIOD[1]) -> DataFrame:
    """Cleaned weekly impressions with brand names and normalized markets."""
    clean = _stored_clean(spark, tables_dir, (start, end))
    return D.weekly_brand_impressions(clean, D.dedupe_brand_map(_clean_map(spark, tables_dir)))


def null_key_impressions_lost(spark: SparkSession, tables_dir: str, start: str = EXTRACT_PERIOD[0],
                              end: str = EXTRACT_PERIOD[1]) -> DataFrame:
    """Rows and impressions the weekly re-summing drops for NULL grouping columns."""
    clean = _clean(spark, tables_dir, (start, end))
    return D.lost_null_key_impressions(clean, D.dedupe_brand_map(_clean_map(spark, tables_dir)))


def campaign_buy_counts(spark: SparkSession, tables_dir: str, start: str = CHECK_PERIOD[0],
                        end: str = CHECK_PERIOD[1]) -> DataFrame:
    """Campaigns delivered under more than one buy in the period."""
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return D.campaign_buy_counts(D.extract_period_impressions(delivery, start, end))


def buy_campaign_counts(spark: SparkSession, tables_dir: str, start: str = CHECK_PERIOD[0],
                        end: str = CHECK_PERIOD[1]) -> DataFrame:
    """Buys shared by more than one campaign in the period."""
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return D.buy_campaign_counts(D.extract_period_impressions(delivery, start, end))


def null_product_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions without a product code, by campaign and buy."""
    return D.null_product_code_report(_clean(spark, tables_dir))


def multiple_buy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions of campaigns with several buys, by campaign, product and buy."""
    extract = _check_extract(spark, tables_dir)
    return D.multiple_buy_report(D.clean_delivery(extract), D.campaign_buy_counts(extract))


def multiple_campaign_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions of buys shared by several campaigns, by campaign, product and buy."""
    extract = _check_extract(spark, tables_dir)
    return D.multiple_campaign_report(D.clean_delivery(extract), D.buy_campaign_counts(extract))


def unmapped_product_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions under product codes missing from the brand map."""
    return D.unmapped_product_code_report(_clean(spark, tables_dir), _clean_map(spark, tables_dir))


def duplicate_brand_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes that appear more than once in the cleaned brand map."""
    return D.duplicate_brand_code_report(_clean_map(spark, tables_dir))


def brand_join_cardinality(spark: SparkSession, tables_dir: str, start: str = EXTRACT_PERIOD[0],
                           end: str = EXTRACT_PERIOD[1]) -> DataFrame:
    """Whether attaching brand names keeps the delivery row count."""
    clean = _clean(spark, tables_dir, (start, end))
    return D.brand_join_cardinality(clean, D.dedupe_brand_map(_clean_map(spark, tables_dir)))


def null_brand_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows left without a brand name after the brand join."""
    return D.null_brand_rows_report(_clean(spark, tables_dir), D.dedupe_brand_map(_clean_map(spark, tables_dir)))


def read_hierarchy_file(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A delivered hierarchy file, cleaned as the refresh needs it: no empty or repeated rows, no padding.

    Its header may be padded but must have every column of the hierarchy. A
    campaign id that is no number stops the read.
    """
    rows = scan_delivered_csv(spark, path, CAMPAIGN_HIERARCHY.fieldNames(), line_breaks=line_breaks)
    return D.clean_hierarchy(rows).withColumn("campaign_id", F.col("campaign_id").cast("bigint"))


def hierarchy_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with more than one distinct hierarchy row."""
    h = D.clean_hierarchy(read_table(spark, tables_dir, "campaign_hierarchy"))
    return D.hierarchy_conflicts(h)


def quality_gate(spark: SparkSession, tables_dir: str, start: str = CHECK_PERIOD[0],
                 end: str = CHECK_PERIOD[1]) -> DataFrame:
    """Every refresh check for one period in one report: failures, action, pass.

    Each check contributes one row per failure (the empty-extract check one
    row when the extract is empty; the unmapped check one per distinct code).
    """
    extract = _check_extract(spark, tables_dir, start, end)
    clean = D.clean_delivery(extract)
    cmap = _clean_map(spark, tables_dir)
    empty = _count(extract).where(F.col("n") == 0)
    return check_gate({
        "not_empty": (empty, "stop"),
        "duplicate_brand_code": (D.duplicate_brand_code_report(cmap), "stop"),
        "null_product_code": (clean.where(F.col("product_code").isNull()), "hold"),
        "campaign_multiple_buys": (D.campaign_buy_counts(extract), "hold"),
        "buy_multiple_campaigns": (D.buy_campaign_counts(extract), "hold"),
        "unmapped_product_code": (D.unmapped_product_code_report(clean, cmap).select("product_code").distinct(), "report"),
    })


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, NULL count and row count of every delivery column."""
    return profile_columns(read_table(spark, tables_dir, "ad_delivery"))


def dedupe_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows with re-sent identical copies removed."""
    return D.drop_resent_rows(read_table(spark, tables_dir, "ad_delivery"))


def delivery_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First rows of the delivery table ordered by every column, NULLs first."""
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return preview(delivery, n, list(AD_DELIVERY.fieldNames()))


def approx_buys_per_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buys per campaign with a mergeable sketch.

    Sketches of 2^14 registers merge map-side, so a campaign holding a large
    share of rows never gathers its buys into one task. Counts far below the
    number of registers are practically exact.
    """
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return (
        delivery.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("buy", 14)).cast("double").alias("approx_buys"))
    )


def estimate_sentinel_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery rows with the estimate-number sentinel 'JAS' replaced by '999'."""
    return replace_value(read_table(spark, tables_dir, "ad_delivery"), "estimate_number", {"JAS": "999"})


def report_sink_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the NULL-product-code report as headed text and read it back."""
    path = out_dir or fresh_folder(spark, "null_product_code_report")
    sink_csv(null_product_code_report(spark, tables_dir), path)
    schema = T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("buy", T.StringType()),
        T.StructField("impressions", T.LongType()),
    ])
    return scan_csv(spark, path, schema=schema, keep_empty_strings=True)


# ----- the gated refresh ------------------------------------------------------

PUBLISHED_SCHEMA = T.StructType(
    [AD_DELIVERY[c] for c in DELIVERY_DIMENSIONS]
    + [T.StructField(D.BRAND_COLUMN, T.StringType()), T.StructField("impressions", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in HIERARCHY_COLUMNS]
    + [T.StructField("tactic", T.StringType()), T.StructField("refresh_qtr", T.StringType())]
)


@dataclass
class RefreshLayout:
    """Where a refresh writes: two published copies (the last is guarded) and reports."""

    root: str

    @property
    def destinations(self) -> list[str]:
        return [f"{self.root}/final", f"{self.root}/final_guarded"]

    def report(self, refresh_qtr: str, check: str, run_id: str) -> str:
        return f"{self.root}/reports/{refresh_qtr}/{run_id}/{check}"


@dataclass
class RefreshResult:
    """Outcome of one refresh: ``success``, ``pending`` or ``failed``, with a reason."""

    status: str
    reason: str
    refresh_qtr: str
    published_rows: int = 0
    reports: dict[str, str] = field(default_factory=dict)
    copies: list[str] = field(default_factory=list)
    run_id: str = ""

    def write_report(self, layout: RefreshLayout, name: str, rows: DataFrame) -> None:
        path = layout.report(self.refresh_qtr, name, self.run_id)
        sink_csv(rows, path)
        self.reports[name] = path


def _validate(params: Mapping[str, str]) -> tuple[str, str, str]:
    if set(params) != set(REFRESH_PARAMETERS):
        raise ValueError(f"refresh takes exactly {REFRESH_PARAMETERS}, got {sorted(params)}")
    start = dt.date.fromisoformat(str(params["start_date"]))
    end = dt.date.fromisoformat(str(params["end_date"]))
    return start.isoformat(), end.isoformat(), str(params["refresh_qtr"])


def tag_periods(delivery: DataFrame, periods: list[tuple[str, str, str]]) -> DataFrame:
    """Agency-brand delivery rows tagged with every period whose span holds their week.

    ``periods`` are (start, end, label). A bounding filter over all periods
    reaches the Parquet scan; the per-period match is one array filter per
    row, so every period is extracted in a single scan.
    """
    lo = min(p[0] for p in periods)
    hi = max(p[1] for p in periods)
    rows = D.delivery_period_rows(delivery, lo, hi)
    spans = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"))
        for start, end, label in periods
    ])
    hits = F.filter(spans, lambda p: (F.col("bda_start_week") >= p["start"]) & (F.col("bda_end_week") <= p["end"]))
    return rows.select("*", F.explode(F.transform(hits, lambda p: p["label"])).alias("refresh_qtr"))


def period_extracts(delivery: DataFrame, periods: list[tuple[str, str, str]]) -> DataFrame:
    """The period extract of every period at once, keyed by ``refresh_qtr``."""
    return D.sum_by_dimensions(tag_periods(delivery, periods), ["refresh_qtr", *DELIVERY_DIMENSIONS])


def stored_extracts(delivery: DataFrame, periods: list[tuple[str, str, str]]) -> DataFrame:
    """The extracts of :func:`period_extracts`, written to the shared folder with one part for each period.

    Whatever is computed from them afterwards reads the parts it needs, and the
    delivery table is scanned once.
    """
    found = period_extracts(delivery, periods)
    folder = fresh_folder(delivery.sparkSession, "period_extracts")
    found.write.partitionBy("refresh_qtr").parquet(folder)
    return delivery.sparkSession.read.schema(found.schema).parquet(folder)


def _check_extract(spark: SparkSession, tables_dir: str, start: str = CHECK_PERIOD[0], end: str = CHECK_PERIOD[1]) -> DataFrame:
    """The stored extract of one period, for reports that need it more than once."""
    delivery = read_table(spark, tables_dir, "ad_delivery")
    return stored_extracts(delivery, [(start, end, "period")]).drop("refresh_qtr")


def _per_period(df: DataFrame, check: str) -> DataFrame:
    return df.groupBy("refresh_qtr").agg(F.count(F.lit(1)).alias("n")).select("refresh_qtr", F.lit(check).alias("check"), "n")


def gate_counts(extracts: DataFrame, cleaned_map: DataFrame) -> dict[tuple[str, str], int]:
    """Failing counts of the blocking and holding checks, for every period in one action."""
    clean = D.clean_delivery(extracts)
    codes = cleaned_map.select(F.col("donovon_code").alias("__code"))
    parts = [
        _per_period(extracts, "extract"),
        _per_period(clean.where(F.col("product_code").isNull()), "null_product_code"),
        _per_period(extracts.groupBy("refresh_qtr", "campaign_id").agg(F.count_distinct("buy").alias("c"))
                    .where(F.col("c") > 1), "campaign_multiple_buys"),
        _per_period(extracts.groupBy("refresh_qtr", "buy").agg(F.count_distinct("campaign_id").alias("c"))
                    .where(F.col("c") > 1), "buy_multiple_campaigns"),
        _per_period(clean.where(F.col("product_code").isNotNull())
                    .join(codes, F.col("product_code") == F.col("__code"), "left_anti")
                    .select("refresh_qtr", "product_code", "buy").distinct(), "unmapped_product_code"),
        D.duplicate_brand_code_report(cleaned_map).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(None).cast("string").alias("refresh_qtr"), F.lit("duplicate_brand_code").alias("check"), "n"),
    ]
    union = parts[0]
    for p_ in parts[1:]:
        union = union.unionByName(p_)
    return {(r["refresh_qtr"], r["check"]): int(r["n"]) for r in union.collect()}


def brand_join_counts(extracts: DataFrame, brand_lookup: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Per period: rows before and after the brand join, and joined rows without a brand.

    Computed from per-code counts of the lookup, without materializing the join.
    """
    per_code = brand_lookup.groupBy(F.col("donovon_code").alias("__code")).agg(
        F.count(F.lit(1)).alias("__m"), F.count_if(F.col(D.BRAND_COLUMN).isNull()).alias("__m_null")
    )
    clean = D.clean_delivery(extracts).select("refresh_qtr", "product_code")
    joined = clean.join(F.broadcast(per_code), F.col("product_code").eqNullSafe(F.col("__code")), "left")
    rows = joined.groupBy("refresh_qtr").agg(
        F.count(F.lit(1)).alias("before"),
        F.sum(F.coalesce(F.col("__m"), F.lit(1))).alias("after"),
        F.sum(F.when(F.col("__m").isNull(), F.lit(1)).otherwise(F.col("__m_null"))).alias("no_brand"),
    ).collect()
    return {r["refresh_qtr"]: (int(r["before"]), int(r["after"]), int(r["no_brand"])) for r in rows}


def check_refreshes(delivery: DataFrame, brand_map: DataFrame, hierarchy: DataFrame,
                    params_list: list[Mapping[str, str]], layout: RefreshLayout) -> list[tuple[RefreshResult, DataFrame | None]]:
    """Every period's outcome so far and, if no check stands against it, the rows to publish.

    Order of decisions per period: an empty extract or a repeated brand code
    fails the run; a NULL product code or a campaign/buy that is not
    one-to-one holds it as pending; a brand join that changes the row count
    or leaves a brand NULL fails it. Each failing check writes its report.

    The delivery table is scanned once for all periods. Its extract is written
    to the shared folder, one part for each period, and every count, report and
    published table reads only the part it needs.
    """
    periods = [_validate(p) for p in params_list]
    run_id = uuid.uuid4().hex[:12]
    extracts = stored_extracts(delivery, periods)
    cmap = D.clean_brand_map(brand_map)
    brand_lookup = D.dedupe_brand_map(cmap)
    counts = gate_counts(extracts, cmap)
    joins: dict[str, tuple[int, int, int]] | None = None
    hot: list | None = None
    clean_hierarchy = D.clean_hierarchy(hierarchy)
    results: list[tuple[RefreshResult, DataFrame | None]] = []
    for start, end, qtr in periods:
        result = RefreshResult("failed", "", qtr, run_id=run_id)
        results.append((result, None))

        def n(check: str) -> int:
            return counts.get((qtr, check), 0)

        extract = extracts.where(F.col("refresh_qtr") == qtr).drop("refresh_qtr")
        clean = D.clean_delivery(extract)
        if n("extract") == 0:
            result.reason = "no delivery rows in the period"
            continue
        if counts.get((None, "duplicate_brand_code"), 0):
            result.write_report(layout, "duplicate_brand_code", D.duplicate_brand_code_report(cmap))
            result.reason = "duplicate product codes in the brand map"
            continue
        if n("unmapped_product_code"):
            result.write_report(layout, "unmapped_product_code", D.unmapped_product_code_report(clean, cmap))
        held = []
        if n("null_product_code"):
            result.write_report(layout, "null_product_code", D.null_product_code_report(clean))
            held.append("null product codes")
        if n("campaign_multiple_buys"):
            result.write_report(layout, "multiple_buy", D.multiple_buy_report(clean, D.campaign_buy_counts(extract)))
            held.append("campaigns with several buys")
        if n("buy_multiple_campaigns"):
            result.write_report(layout, "multiple_campaign", D.multiple_campaign_report(clean, D.buy_campaign_counts(extract)))
            held.append("buys in several campaigns")
        if held:
            result.status, result.reason = "pending", "quality checks hold the run: " + ", ".join(held)
            continue
        if joins is None:
            joins = brand_join_counts(extracts, brand_lookup)
        before, after, no_brand = joins.get(qtr, (0, 0, 0))
        if before != after:
            result.reason = f"brand join changed row count {before} -> {after}"
            continue
        if no_brand:
            result.write_report(layout, "null_brand_names", D.null_brand_rows_report(clean, brand_lookup))
            result.reason = "rows without a brand name after the brand join"
            continue
        if hot is None:
            # Campaigns with a large share of the extract, found once for all periods.
            hot = hot_keys(extracts, "campaign_id", total=sum(v for (_, c), v in counts.items() if c == "extract"))
        rows = D.publishable_rows(clean, brand_lookup, clean_hierarchy, qtr, hot_campaigns=hot)
        result.status, result.reason = "success", "all checks passed"
        results[-1] = (result, rows.select(*PUBLISHED_SCHEMA.fieldNames()))
    return results


def _report_exceptions(spark: SparkSession, result: RefreshResult, layout: RefreshLayout, folder: str) -> None:
    """Count the rows about to be published in ``folder`` and report those without a hierarchy key."""
    copy = spark.read.schema(PUBLISHED_SCHEMA).parquet(folder)
    exceptions = D.hierarchy_exceptions_report(copy)
    found = check_counts({"rows": copy, "exceptions": exceptions})
    result.published_rows = found["rows"]
    if found["exceptions"]:
        result.write_report(layout, "hierarchy_exceptions", exceptions)


def run_refreshes(delivery: DataFrame, brand_map: DataFrame, hierarchy: DataFrame,
                  params_list: list[Mapping[str, str]], layout: RefreshLayout) -> list[RefreshResult]:
    """Checked, enriched weekly impressions for several periods, each published once.

    Periods that pass the checks of :func:`check_refreshes` are published to both
    destinations, the guarded copy last; existing output for the period fails it.
    The hierarchy exceptions report is written before the guarded copy, so a
    period that counts as published always has it.
    """
    spark = delivery.sparkSession
    results = []
    for result, rows in check_refreshes(delivery, brand_map, hierarchy, params_list, layout):
        results.append(result)
        if rows is None:
            continue
        outcome = publish_once(rows, layout.destinations, result.refresh_qtr,
                               before_guarded=lambda folder: _report_exceptions(spark, result, layout, folder))
        result.status = "success" if outcome.published else "failed"
        result.reason, result.copies = outcome.reason, outcome.copies
    return results


def run_refresh(delivery: DataFrame, brand_map: DataFrame, hierarchy: DataFrame, params: Mapping[str, str],
                layout: RefreshLayout) -> RefreshResult:
    """Checked, enriched weekly impressions for one period, published once (see :func:`run_refreshes`)."""
    return run_refreshes(delivery, brand_map, hierarchy, [params], layout)[0]


def published_or_empty(spark: SparkSession, layout: RefreshLayout, refresh_qtr: str) -> DataFrame:
    """The guarded published copy of a quarter, or an empty table of the same layout."""
    df = read_published(spark, layout.destinations, refresh_qtr, schema=PUBLISHED_SCHEMA)
    return df if df is not None else spark.createDataFrame([], PUBLISHED_SCHEMA)


def campaign_refresh(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                     params: Mapping[str, str] = FIRST_QUARTER) -> DataFrame:
    """Run the first-quarter refresh into a fresh location and return what it published."""
    layout = RefreshLayout(out_root or fresh_folder(spark, "campaign_refresh"))
    delivery, brand_map, hierarchy = _tables(spark, tables_dir)
    result = run_refresh(delivery, brand_map, hierarchy, params, layout)
    return published_or_empty(spark, layout, result.refresh_qtr)


def hierarchy_exceptions_report(spark: SparkSession, tables_dir: str,
                                params: Mapping[str, str] = FIRST_QUARTER) -> DataFrame:
    """Rows the first-quarter refresh would publish whose campaign lacks a hierarchy key.

    Empty when a check holds or fails the refresh. Nothing is published.
    """
    layout = RefreshLayout(fresh_folder(spark, "hierarchy_exceptions_report"))
    rows = check_refreshes(*_tables(spark, tables_dir), [params], layout)[0][1]
    return D.hierarchy_exceptions_report(rows if rows is not None else spark.createDataFrame([], PUBLISHED_SCHEMA))


# ----- revisions of published quarters ------------------------------------------

CHANGES_SCHEMA = "campaign_id bigint, bda_start_week date, before bigint, after bigint, change bigint"


def impression_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Campaigns and weeks whose published impressions differ, 0 where a side has no rows."""
    nothing = F.lit(0).cast("bigint")
    old = before.select("campaign_id", "bda_start_week", F.col("impressions").alias("before"), nothing.alias("after"))
    new = after.select("campaign_id", "bda_start_week", nothing.alias("before"), F.col("impressions").alias("after"))
    sums = old.unionByName(new).groupBy("campaign_id", "bda_start_week").agg(
        F.coalesce(F.sum("before"), nothing).alias("before"), F.coalesce(F.sum("after"), nothing).alias("after"))
    return sums.where(F.col("before") != F.col("after")).withColumn("change", F.col("after") - F.col("before"))


def revise_refresh(delivery: DataFrame, brand_map: DataFrame, hierarchy: DataFrame, params: Mapping[str, str],
                   layout: RefreshLayout) -> tuple[RefreshResult, DataFrame]:
    """Run a quarter's refresh again and, if it passes all checks, replace what is published.

    Both copies change over in one step, after the revision report (what changed
    by campaign and week) and the hierarchy exceptions report are written. If a
    check fails, the published rows stay and there are no changes. Returns the
    outcome and the changes.
    """
    spark = delivery.sparkSession
    result, rows = check_refreshes(delivery, brand_map, hierarchy, [params], layout)[0]
    if rows is None:
        return result, spark.createDataFrame([], CHANGES_SCHEMA)
    before = published_or_empty(spark, layout, result.refresh_qtr)

    def report(folder: str) -> None:
        _report_exceptions(spark, result, layout, folder)
        result.write_report(layout, "revision", impression_changes(before, spark.read.schema(PUBLISHED_SCHEMA).parquet(folder)))

    outcome = publish_revision(rows, layout.destinations, result.refresh_qtr, before_guarded=report)
    result.reason, result.copies = outcome.reason, outcome.copies
    return result, scan_csv(spark, result.reports["revision"], schema=T._parse_datatype_string(CHANGES_SCHEMA))


def refresh_revision(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                     params: Mapping[str, str] = FIRST_QUARTER, first_run: str = "2023-10-09 00:00:00+00:00") -> DataFrame:
    """Publish a quarter as it stood at its first run, then revise it with the rows that came late.

    The first run knows the delivery rows loaded before ``first_run`` (or at an
    unknown time). Returns what the revision changed, by campaign and week.
    """
    layout = RefreshLayout(out_root or fresh_folder(spark, "refresh_revision"))
    delivery, brand_map, hierarchy = _tables(spark, tables_dir)
    known = delivery.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < F.lit(first_run).cast("timestamp")))
    run_refresh(known, brand_map, hierarchy, params, layout)
    return revise_refresh(delivery, brand_map, hierarchy, params, layout)[1]


def fiscal_quarters(n: int = 8, first: dt.date = FISCAL_YEAR_START) -> list[dict[str, str]]:
    """Refresh parameters of ``n`` consecutive fiscal quarters (fiscal years start in July)."""
    out = []
    for k in range(n):
        start = first + dt.timedelta(days=QUARTER_DAYS * k)
        end = start + dt.timedelta(days=QUARTER_DAYS - 1)
        fy = first.year + 1 + k // 4
        out.append({"start_date": start.isoformat(), "end_date": end.isoformat(),
                    "refresh_qtr": f"FY{fy % 100:02d}Q{k % 4 + 1}"})
    return out


def campaign_refresh_all_quarters(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                  quarters: int = 8) -> DataFrame:
    """Run the refresh for every fiscal quarter of the data and report each outcome."""
    layout = RefreshLayout(out_root or fresh_folder(spark, "campaign_refresh_all_quarters"))
    delivery, brand_map, hierarchy = _tables(spark, tables_dir)
    rows = []
    params_list = fiscal_quarters(quarters)
    for params, r in zip(params_list, run_refreshes(delivery, brand_map, hierarchy, params_list, layout)):
        rows.append((params["refresh_qtr"], dt.date.fromisoformat(params["start_date"]),
                     dt.date.fromisoformat(params["end_date"]), r.status, int(r.published_rows)))
    schema = "refresh_qtr string, start_date date, end_date date, status string, published_rows bigint"
    return spark.createDataFrame(rows, schema)


def publish_weekly_once(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                        params: Mapping[str, str] = FIRST_QUARTER) -> DataFrame:
    """Run the same quarter twice; the second run is refused and the copy stays single."""
    layout = RefreshLayout(out_root or fresh_folder(spark, "publish_weekly_once"))
    delivery, brand_map, hierarchy = _tables(spark, tables_dir)
    first = run_refresh(delivery, brand_map, hierarchy, params, layout)
    second = run_refresh(delivery, brand_map, hierarchy, params, layout)
    if first.status == "success" and second.status != "failed":
        raise RuntimeError("a second refresh of a published quarter was not refused")
    return published_or_empty(spark, layout, params["refresh_qtr"])


def impressions_reconciliation(spark: SparkSession, tables_dir: str, quarters: int = 8) -> DataFrame:
    """Per fiscal quarter: where the extract's impressions go on their way to publication."""
    return reconcile_impressions(*_tables(spark, tables_dir), fiscal_quarters(quarters))


def reconcile_impressions(delivery: DataFrame, brand_map: DataFrame, hierarchy: DataFrame, params_list: list[Mapping[str, str]]) -> DataFrame:
    """Follow each period's impressions from the extract to the rows that would be published.

    ``extract_impressions`` are summed before anything is joined;
    ``weekly_impressions`` and ``lost_impressions`` (rows with a NULL grouping
    column) after the brand join; ``repeated_impressions`` are counted again
    because a campaign has several hierarchy rows. ``balanced`` tells whether
    weekly and lost ones add up to the extract: they do not where a repeated
    brand code multiplies rows, which the refresh refuses to publish.
    """
    extracts = stored_extracts(delivery, [_validate(p) for p in params_list])
    impressions = F.coalesce(F.col("impressions"), F.lit(0))
    nothing = F.lit(0).cast("bigint")
    lookup = D.dedupe_brand_map(D.clean_brand_map(brand_map))
    per_campaign = D.clean_hierarchy(hierarchy).groupBy(F.col("campaign_id").alias("__cid")).agg(F.count(F.lit(1)).alias("__h"))
    # Only sums by campaign meet the hierarchy, so a campaign with most of the rows is one of them.
    lost = D.null_count(D.WEEKLY_GROUP_COLUMNS) > 0
    enriched = D.format_markets(D.attach_brands(D.clean_delivery(extracts), lookup)).groupBy("refresh_qtr", "campaign_id").agg(
        F.sum(F.when(lost, impressions).otherwise(nothing)).alias("lost"), F.sum(F.when(lost, nothing).otherwise(impressions)).alias("weekly"))
    followed = enriched.join(per_campaign, F.col("campaign_id").eqNullSafe(F.col("__cid")), "left").select(
        "refresh_qtr", nothing.alias("extract"), "weekly", "lost", (F.col("weekly") * (F.coalesce("__h", F.lit(1)) - 1)).alias("repeated"))
    totals = extracts.select("refresh_qtr", impressions.alias("extract"), nothing.alias("weekly"), nothing.alias("lost"), nothing.alias("repeated"))
    return totals.unionByName(followed).groupBy("refresh_qtr").agg(
        *[F.sum(name).alias(f"{name}_impressions") for name in ("extract", "weekly", "lost", "repeated")]
    ).withColumns({
        "published_impressions": F.col("weekly_impressions") + F.col("repeated_impressions"),
        "balanced": F.col("extract_impressions") == F.col("weekly_impressions") + F.col("lost_impressions"),
    })


WHOLE_SPAN = ("2023-07-03", "2025-06-29")


def brand_weekly_trend(spark: SparkSession, tables_dir: str, start: str = WHOLE_SPAN[0],
                       end: str = WHOLE_SPAN[1]) -> DataFrame:
    """Weekly impressions per mapped brand with the change against the brand's previous week.

    Impressions are the cleaned, branded weekly impressions of the span
    summed by (brand, week). The window runs per brand over at most one row
    per week, so even a brand with a third of all rows is a short series.
    ``previous_week`` is the brand's latest earlier week with impressions.
    """
    clean = _stored_clean(spark, tables_dir, (start, end))
    weekly = D.weekly_brand_impressions(clean, D.dedupe_brand_map(_clean_map(spark, tables_dir)))
    per_week = weekly.groupBy(D.BRAND_COLUMN, "bda_start_week").agg(F.sum("impressions").alias("impressions"))
    w = Window.partitionBy(D.BRAND_COLUMN).orderBy("bda_start_week")
    return per_week.select(
        D.BRAND_COLUMN,
        "bda_start_week",
        "impressions",
        F.lag("bda_start_week").over(w).alias("previous_week"),
        F.lag("impressions").over(w).alias("previous_impressions"),
    ).withColumn("change", F.col("impressions") - F.col("previous_impressions"))


def refresh_report_summary(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                           quarters: int = 8) -> DataFrame:
    """Per fiscal quarter and failing check: the rows of the report the refresh wrote.

    Runs every quarter's refresh into a fresh location, reads each written
    report back from its folder and counts all of them in one aggregation.
    Quarters that wrote no report have no rows.
    """
    layout = RefreshLayout(out_root or fresh_folder(spark, "refresh_report_summary"))
    delivery, brand_map, hierarchy = _tables(spark, tables_dir)
    results = run_refreshes(delivery, brand_map, hierarchy, fiscal_quarters(quarters), layout)
    parts = [
        scan_csv_strings(spark, path).select(
            F.lit(r.refresh_qtr).alias("refresh_qtr"), F.lit(r.status).alias("status"), F.lit(check).alias("check")
        )
        for r in results
        for check, path in sorted(r.reports.items())
    ]
    if not parts:
        return spark.createDataFrame([], "refresh_qtr string, status string, check string, rows bigint")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("refresh_qtr", "status", "check").agg(F.count(F.lit(1)).alias("rows"))


SERIES_COLUMNS = ("product_code_brand_name", "media_channel")


def media_series(delivery: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Impressions of every brand and media channel for every week from ``start`` to ``end``.

    A series is a pair found in the period (NULL equals NULL). Each gets one empty
    row for every week, and these are summed up together with what was delivered,
    so gaps need no join.
    """
    rows = D.delivery_period_rows(delivery, start, end).select(
        *[strip_unicode(F.col(c)).alias(c) for c in SERIES_COLUMNS],
        F.floor(F.datediff("bda_start_week", F.lit(start)) / 7).cast("int").alias("week"),
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
    )
    delivered = rows.groupBy(*SERIES_COLUMNS, "week").agg(F.sum("impressions").alias("impressions"))
    weeks = F.sequence(F.lit(0), F.lit(((end - start).days + 1) // 7 - 1))
    calendar = rows.select(*SERIES_COLUMNS).distinct().select(
        *SERIES_COLUMNS, F.explode(weeks).alias("week"), F.lit(0).cast("bigint").alias("impressions"))
    first_day = F.date_add(F.lit(start), F.col("week") * 7)
    return delivered.unionByName(calendar).groupBy(*SERIES_COLUMNS, "week").agg(F.sum("impressions").alias("impressions")).select(
        *SERIES_COLUMNS, first_day.alias("week_start"), F.date_add(first_day, 6).alias("week_end"), "impressions")


def weekly_media_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None, start: str = WHOLE_SPAN[0],
                        end: str = WHOLE_SPAN[1]) -> DataFrame:
    """Write the gap-free weekly series of every brand and media channel, sorted by both and week, for media models."""
    series = media_series(read_table(spark, tables_dir, "ad_delivery"), dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    path = out_dir or fresh_folder(spark, "weekly_media_series")
    sort_by_keys(series, [*SERIES_COLUMNS, "week_start"]).write.mode("errorifexists").parquet(path)
    return spark.read.schema(series.schema).parquet(path)


# Both periods come from one scan: each row says which of them it belongs to.
PERIOD_COMPARISON_QUERY = """
WITH delivered AS (
    SELECT translate(upper(btrim(dma, :spaces)), '/,', '--') AS market,
           btrim(media_channel, :spaces) AS media_channel,
           CASE WHEN bda_start_week >= :start AND bda_end_week <= :end THEN 1 ELSE 0 END AS current,
           CASE WHEN bda_start_week >= :previous_start AND bda_end_week <= :previous_end THEN 1 ELSE 0 END AS previous,
           coalesce(impressions, 0) AS impressions
    FROM {delivery}
    WHERE bda_start_week >= least(:start, :previous_start) AND bda_end_week <= greatest(:end, :previous_end)
      AND endswith(brand, :agency) AND NOT contains(buy, 'BidManager') AND NOT contains(buy, 'DART')
), compared AS (
    SELECT market, media_channel, sum(current * impressions) AS impressions, sum(previous * impressions) AS previous_impressions
    FROM delivered
    WHERE current + previous > 0
    GROUP BY market, media_channel
)
SELECT *, impressions - previous_impressions AS change,
       try_divide(CAST(impressions - previous_impressions AS DOUBLE), CAST(previous_impressions AS DOUBLE)) AS change_ratio
FROM compared
"""


def compare_periods(delivery: DataFrame, start: str, end: str, previous_start: str, previous_end: str) -> DataFrame:
    """Impressions by market and media channel in two periods, with the change from the previous one."""
    dates = {"start": start, "end": end, "previous_start": previous_start, "previous_end": previous_end}
    return scan_query(
        delivery.sparkSession, PERIOD_COMPARISON_QUERY,
        {**{name: dt.date.fromisoformat(day) for name, day in dates.items()}, "spaces": UNICODE_WHITESPACE, "agency": D.AGENCY_BRAND_SUFFIX},
        {"delivery": delivery},
    )


def quarter_comparison(spark: SparkSession, tables_dir: str, out_dir: str | None = None, start: str = "2023-10-02", end: str = "2023-12-31",
                       previous_start: str = "2023-07-03", previous_end: str = "2023-10-01") -> DataFrame:
    """Write a headed sheet comparing a quarter's impressions with the previous quarter's, and return it as read back."""
    compared = compare_periods(read_table(spark, tables_dir, "ad_delivery"), start, end, previous_start, previous_end)
    path = out_dir or fresh_folder(spark, "quarter_comparison")
    sink_csv(compared, path)
    return scan_csv(spark, path, schema=compared.schema, keep_empty_strings=True)
