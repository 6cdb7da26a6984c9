"""Operators of the weekly campaign-impressions refresh.

The period extract is the only operator that reads the large delivery
table; every check and report downstream reads the (much smaller)
extract, so a refresh can persist it once and scan the source once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_label
from tablewright.operators.clean import drop_all_null_rows, drop_columns, filter_like, filter_period, q, trim_values
from tablewright.operators.quality import (
    check_join_cardinality,
    check_many_to_one,
    check_null_key,
    check_one_to_many,
    check_unique_key,
    check_unmapped_codes,
    report_exceptions,
    report_flagged,
)
from tablewright.operators.relational import (
    BROADCAST_MAX_ROWS,
    broadcast_if_small,
    duplicate_key_rows,
    key_for_values,
    left_join_splitting_hot_keys,
)
from tablewright.sources.tables import DELIVERY_DIMENSIONS, HIERARCHY_COLUMNS

# Agency brands end with this label; buys placed through these tools are
# reported elsewhere and excluded.
AGENCY_BRAND_SUFFIX = "OMD"
EXCLUDED_BUY_MARKERS = ("BidManager", "DART")

BRAND_COLUMN = "new_bda_brand_names"
WEEKLY_GROUP_COLUMNS = (*DELIVERY_DIMENSIONS, BRAND_COLUMN)

# What differs between the rows of one placement in one month; all other columns describe the placement.
ROW_COLUMNS = ("dma", "bda_start_week", "bda_end_week", "impressions", "loaded_at")


def sum_by_dimensions(rows: DataFrame, keys: Sequence[str], describe: Callable[[DataFrame], DataFrame] | None = None,
                      **sums: Column) -> DataFrame:
    """``rows`` grouped by ``keys`` (NULL equals NULL), by default with their summed ``impressions``.

    The texts that describe a placement are shuffled once for each combination
    and not with every row (see :func:`key_for_values`). ``describe`` joins more
    columns to these combinations, which repeats or drops sums as it would if
    they were joined to the result.
    """
    sums = sums or {"impressions": F.sum("impressions")}
    placement = [c for c in keys if c in WEEKLY_GROUP_COLUMNS and c not in ROW_COLUMNS]
    short, values = key_for_values(rows, placement, "__placement")
    grouped = short.groupBy("__placement", *[q(c) for c in keys if c not in placement]).agg(
        *[total.alias(name) for name, total in sums.items()])
    described = describe(values) if describe else values
    added = [q(c) for c in described.columns if c not in values.columns]
    return grouped.join(described, "__placement").select(*[q(c) for c in keys], *sums, *added)


def drop_resent_rows(delivery: DataFrame) -> DataFrame:
    """Delivery rows without identical copies, compared in every column as stored."""
    short, values = key_for_values(delivery, [c for c in delivery.columns if c not in ROW_COLUMNS], "__placement")
    return short.distinct().join(values, "__placement").select(*[q(c) for c in delivery.columns])


def delivery_period_rows(delivery: DataFrame, start: date | str, end: date | str,
                         brand_suffix: str = AGENCY_BRAND_SUFFIX,
                         excluded_buys: Sequence[str] = EXCLUDED_BUY_MARKERS) -> DataFrame:
    """Raw delivery rows of weeks wholly inside [start, end], agency brands, allowed buys.

    Matching is case-sensitive on stored text; a NULL brand, buy or week
    drops the row. All predicates push down to the Parquet scan.
    """
    rows = filter_period(delivery, "bda_start_week", "bda_end_week", start, end)
    return filter_like(rows, ("brand", brand_suffix), {"buy": excluded_buys})


def extract_period_impressions(delivery: DataFrame, start: date | str, end: date | str, **filters) -> DataFrame:
    """Impressions of the period summed by the 17 dimensions as stored.

    NULL groups with NULL; the sum is NULL only when every row is NULL.
    """
    return sum_by_dimensions(delivery_period_rows(delivery, start, end, **filters), DELIVERY_DIMENSIONS)


def clean_delivery(extract: DataFrame) -> DataFrame:
    """Drop all-NULL rows and strip Unicode whitespace around every text value."""
    return trim_values(drop_all_null_rows(extract))


def clean_brand_map(brand_map: DataFrame) -> DataFrame:
    """Brand map without all-NULL rows, values stripped (identical rows kept)."""
    return trim_values(drop_all_null_rows(brand_map))


def dedupe_brand_map(cleaned: DataFrame) -> DataFrame:
    """Cleaned brand map with identical rows dropped, ready to join."""
    return cleaned.dropDuplicates()


def clean_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Reporting hierarchy without buy and brand columns, all-NULL rows or repeats; stripped."""
    h = drop_columns(hierarchy, ["buy", "product_code_brand_name"])
    return trim_values(drop_all_null_rows(h)).dropDuplicates()


def attach_brands(clean: DataFrame, brand_map: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join the cleaned delivery to the deduplicated brand map on the product code.

    NULL matches NULL. The map is a fixed-size lookup, broadcast after a
    size check; a code with several rows multiplies delivery rows.
    """
    m = broadcast_if_small(
        brand_map.select(q("donovon_code").alias("__code"), q(BRAND_COLUMN)), max_rows
    )
    return clean.join(m, q("product_code").eqNullSafe(F.col("__code")), "left").drop("__code")


def null_count(cols: Sequence[str]):
    """Number of NULLs among ``cols`` in a row.

    Filtering on this count instead of a conjunction of IS NOT NULL tests
    keeps the optimizer from deriving one constraint per column, which on
    wide, aliased plans grows without bound.
    """
    total = F.lit(0)
    for c in cols:
        total = total + F.when(q(c).isNull(), F.lit(1)).otherwise(F.lit(0))
    return total


def format_markets(df: DataFrame) -> DataFrame:
    """Upper-case market labels with '/' and ',' as '-'."""
    return df.withColumn("dma", normalize_label(q("dma")))


def weekly_brand_impressions(clean: DataFrame, brand_map: DataFrame,
                             describe: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Branded weekly impressions re-summed after cleaning.

    Rows with a NULL in any of the 18 grouping columns are dropped, as the
    refresh has always done; :func:`lost_null_key_impressions` reports them.
    ``describe`` is that of :func:`sum_by_dimensions`.
    """
    enriched = format_markets(attach_brands(clean, brand_map))
    kept = enriched.where(null_count(WEEKLY_GROUP_COLUMNS) == 0)
    return sum_by_dimensions(kept, WEEKLY_GROUP_COLUMNS, describe, impressions=F.sum(F.coalesce(q("impressions"), F.lit(0))))


def lost_null_key_impressions(clean: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Rows and impressions dropped by the weekly re-summing, per NULL grouping column.

    Each lost row emits the names of its NULL grouping columns, counted by
    one grouped aggregation; the '*' row, always present, counts every lost
    row once.
    """
    enriched = format_markets(attach_brands(clean, brand_map))
    null_names = F.filter(
        F.array(*[F.when(q(c).isNull(), F.lit(c)) for c in WEEKLY_GROUP_COLUMNS]), lambda x: x.isNotNull()
    )
    lost = enriched.select(F.coalesce(q("impressions"), F.lit(0)).alias("imp"), null_names.alias("nulls")).where(
        F.size("nulls") > 0
    )
    per_column = (
        lost.select("imp", F.explode("nulls").alias("column"))
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("imp").cast("bigint").alias("impressions"))
    )
    total = lost.agg(
        F.lit("*").alias("column"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("imp"), F.lit(0)).cast("bigint").alias("impressions"),
    )
    return per_column.unionByName(total)


def attach_hierarchy(placements: DataFrame, hierarchy: DataFrame, hot_campaigns: Sequence = ()) -> DataFrame:
    """Left join placements to the cleaned hierarchy on campaign (NULL matches NULL).

    The hierarchy grows with the number of campaigns, so it is not broadcast
    whole. ``hot_campaigns`` (campaigns with a large share of the rows) are
    split off and joined against a broadcast of their own few hierarchy rows.
    """
    h = hierarchy.select(q("campaign_id").alias("__cid"), *[q(c) for c in HIERARCHY_COLUMNS])
    return left_join_splitting_hot_keys(placements, h, "campaign_id", "__cid", hot_campaigns)


def publishable_rows(clean: DataFrame, brand_map: DataFrame, hierarchy: DataFrame, refresh_qtr: str, tactic: str = "DCM",
                     hot_campaigns: Sequence = ()) -> DataFrame:
    """The refresh's published layout: weekly rows, hierarchy, tactic and quarter.

    The hierarchy is joined to each placement once, not to all its weeks and markets.
    """
    return weekly_brand_impressions(clean, brand_map, lambda found: attach_hierarchy(found, hierarchy, hot_campaigns)).withColumns(
        {"tactic": F.lit(tactic), "refresh_qtr": F.lit(refresh_qtr)}
    )


# ----- check reports ---------------------------------------------------------

def campaign_buy_counts(extract: DataFrame) -> DataFrame:
    """Campaigns with more than one distinct buy (as stored): ``campaign_id, count``."""
    return check_one_to_many(extract, "campaign_id", "buy")


def buy_campaign_counts(extract: DataFrame) -> DataFrame:
    """Buys (as stored) shared by more than one campaign: ``buy, count``."""
    return check_many_to_one(extract, "campaign_id", "buy")


def null_product_code_report(clean: DataFrame) -> DataFrame:
    """Impressions with a NULL product code, by campaign and buy."""
    return check_null_key(clean, "product_code", ["campaign_id", "buy"], "impressions")


def multiple_buy_report(clean: DataFrame, flagged_campaigns: DataFrame) -> DataFrame:
    """Impressions of flagged campaigns by campaign, product and buy."""
    return report_flagged(clean, flagged_campaigns, "campaign_id", ["campaign_id", "product_code", "buy"],
                          "impressions", null_safe=True)


def multiple_campaign_report(clean: DataFrame, flagged_buys: DataFrame) -> DataFrame:
    """Impressions of flagged buys by campaign, product and buy.

    Flagged buys are raw values; a buy flagged only in a padded form matches
    no stripped row.
    """
    return report_flagged(clean, flagged_buys, "buy", ["campaign_id", "product_code", "buy"], "impressions")


def unmapped_product_code_report(clean: DataFrame, cleaned_brand_map: DataFrame) -> DataFrame:
    """Impressions under codes absent from the brand map, by code and buy."""
    return check_unmapped_codes(clean, cleaned_brand_map, "product_code", "donovon_code",
                                ["product_code", "buy"], "impressions")


def duplicate_brand_code_report(cleaned_brand_map: DataFrame) -> DataFrame:
    """Every cleaned brand-map row whose code repeats (identical rows count too)."""
    return check_unique_key(cleaned_brand_map, ["donovon_code"])


def brand_join_cardinality(clean: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Row counts before and after attaching brands."""
    return check_join_cardinality(clean, brand_map, "product_code", "donovon_code")


def null_brand_rows_report(clean: DataFrame, brand_map: DataFrame) -> DataFrame:
    """Whole delivery rows without a brand after the brand join, repeats kept."""
    joined = attach_brands(clean, brand_map)
    return joined.where(q(BRAND_COLUMN).isNull()).select(
        *[q(c) for c in DELIVERY_DIMENSIONS], "impressions", BRAND_COLUMN
    )


def hierarchy_exceptions_report(published: DataFrame) -> DataFrame:
    """Published rows whose campaign has no hierarchy key: ten columns."""
    return report_exceptions(
        published, "Event_Key", ["product_code_brand_name", "campaign_id", "buy", *HIERARCHY_COLUMNS]
    )


def hierarchy_conflicts(cleaned_hierarchy: DataFrame) -> DataFrame:
    """Cleaned hierarchy rows whose campaign has two or more distinct rows, with that count."""
    return duplicate_key_rows(cleaned_hierarchy, ["campaign_id"], count_col="rows")
