"""Reference SQL (DuckDB dialect) for the campaign-impressions jobs.

Each statement states its job's result directly over the raw tables, with
no shared plan, so tests can check the Spark jobs against it.
"""

from __future__ import annotations

import sys

# Every character Python's str.isspace() accepts, as a DuckDB trim set.
_WS = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())
_DIMS = ("dma, campaign_id, buy, bda_start_week, bda_end_week, client_code, product_code, fiscal_year, "
         "quarter_month, campaign_name, media_channel, media_subchannel, campaign_objective, campaign_target, "
         "estimate_description, estimate_number, product_code_brand_name")
_TEXT_DIMS = [c.strip() for c in _DIMS.split(",") if c.strip() not in ("campaign_id", "bda_start_week", "bda_end_week")]


def _tr(col: str) -> str:
    return f"trim({col}, '{_WS}')"


def extract_sql(lo: str, hi: str) -> str:
    return f"""
SELECT {_DIMS}, CAST(sum(impressions) AS BIGINT) AS impressions
FROM ad_delivery
WHERE bda_start_week >= DATE '{lo}' AND bda_end_week <= DATE '{hi}'
  AND brand LIKE '%OMD' AND buy NOT LIKE '%BidManager%' AND buy NOT LIKE '%DART%'
GROUP BY ALL
"""


def clean_sql(lo: str, hi: str) -> str:
    cols = ", ".join(
        _tr(c) + f" AS {c}" if c in _TEXT_DIMS else c for c in [x.strip() for x in _DIMS.split(",")]
    )
    return f"SELECT {cols}, impressions FROM ({extract_sql(lo, hi)})"


CLEAN_BRAND_MAP_SQL = f"""
SELECT {_tr('donovon_code')} AS donovon_code, {_tr('new_bda_brand_names')} AS new_bda_brand_names
FROM brand_map WHERE donovon_code IS NOT NULL OR new_bda_brand_names IS NOT NULL
"""


def enriched_sql(lo: str, hi: str) -> str:
    dims = [x.strip() for x in _DIMS.split(",")]
    sel = ", ".join(
        "replace(replace(upper(c.dma), '/', '-'), ',', '-') AS dma" if d == "dma" else f"c.{d}" for d in dims
    )
    return f"""
SELECT {sel}, b.new_bda_brand_names, c.impressions
FROM ({clean_sql(lo, hi)}) c
LEFT JOIN (SELECT DISTINCT * FROM ({CLEAN_BRAND_MAP_SQL})) b ON c.product_code IS NOT DISTINCT FROM b.donovon_code
"""


def weekly_sql(lo: str, hi: str) -> str:
    dims = [x.strip() for x in _DIMS.split(",")] + ["new_bda_brand_names"]
    not_null = " AND ".join(f"{d} IS NOT NULL" for d in dims)
    return f"""
SELECT {", ".join(dims)}, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
FROM ({enriched_sql(lo, hi)}) WHERE {not_null} GROUP BY ALL
"""


EXTRACT = ("2023-07-03", "2023-10-01")
CHECK = ("2024-01-01", "2024-03-31")

EXTRACT_PERIOD_IMPRESSIONS_SQL = extract_sql(*EXTRACT)
CLEAN_DELIVERY_SQL = clean_sql(*EXTRACT)
WEEKLY_BRAND_IMPRESSIONS_SQL = weekly_sql(*EXTRACT)

CAMPAIGN_BUY_COUNTS_SQL = f"""
SELECT campaign_id, count(DISTINCT buy) AS count FROM ({extract_sql(*CHECK)})
GROUP BY campaign_id HAVING count(DISTINCT buy) > 1
"""

BUY_CAMPAIGN_COUNTS_SQL = f"""
SELECT buy, count(DISTINCT campaign_id) AS count FROM ({extract_sql(*CHECK)})
GROUP BY buy HAVING count(DISTINCT campaign_id) > 1
"""

NULL_PRODUCT_CODE_REPORT_SQL = f"""
SELECT campaign_id, buy, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
FROM ({clean_sql(*CHECK)}) WHERE product_code IS NULL GROUP BY ALL
"""

MULTIPLE_BUY_REPORT_SQL = f"""
SELECT campaign_id, product_code, buy, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
FROM ({clean_sql(*CHECK)}) c
WHERE EXISTS (SELECT 1 FROM ({CAMPAIGN_BUY_COUNTS_SQL}) f WHERE f.campaign_id IS NOT DISTINCT FROM c.campaign_id)
GROUP BY ALL
"""

MULTIPLE_CAMPAIGN_REPORT_SQL = f"""
SELECT campaign_id, product_code, buy, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
FROM ({clean_sql(*CHECK)}) c
WHERE c.buy IN (SELECT buy FROM ({BUY_CAMPAIGN_COUNTS_SQL}))
GROUP BY ALL
"""

UNMAPPED_PRODUCT_CODE_REPORT_SQL = f"""
SELECT product_code, buy, CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions
FROM ({clean_sql(*CHECK)}) c
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_BRAND_MAP_SQL}) m WHERE m.donovon_code = c.product_code)
GROUP BY ALL
"""

DUPLICATE_BRAND_CODE_REPORT_SQL = f"""
SELECT donovon_code FROM (
  SELECT donovon_code, count(*) OVER (PARTITION BY donovon_code) AS n FROM ({CLEAN_BRAND_MAP_SQL})
) WHERE n > 1
"""

BRAND_JOIN_CARDINALITY_SQL = f"""
SELECT (SELECT count(*) FROM ({clean_sql(*EXTRACT)})) AS rows_before,
       (SELECT count(*) FROM ({enriched_sql(*EXTRACT)})) AS rows_after,
       (SELECT count(*) FROM ({clean_sql(*EXTRACT)})) = (SELECT count(*) FROM ({enriched_sql(*EXTRACT)})) AS passed
"""

_NB_DIMS = ", ".join(f"c.{x.strip()}" for x in _DIMS.split(","))
NULL_BRAND_ROWS_REPORT_SQL = f"""
SELECT {_NB_DIMS}, c.impressions, b.new_bda_brand_names
FROM ({clean_sql(*CHECK)}) c
LEFT JOIN (SELECT DISTINCT * FROM ({CLEAN_BRAND_MAP_SQL})) b ON c.product_code IS NOT DISTINCT FROM b.donovon_code
WHERE b.new_bda_brand_names IS NULL
"""

_H_COLS = ["Event_Key", "Event_Name", "Hispanic", "Campaign", "Chapter", "Brand_chapter", "MT_brand"]
CLEAN_HIERARCHY_SQL = f"""
SELECT DISTINCT campaign_id, {", ".join(_tr(c) + " AS " + c for c in _H_COLS)}
FROM campaign_hierarchy
WHERE NOT (campaign_id IS NULL AND {" AND ".join(c + " IS NULL" for c in _H_COLS)})
"""

HIERARCHY_CONFLICTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY campaign_id) AS rows FROM ({CLEAN_HIERARCHY_SQL})
QUALIFY count(*) OVER (PARTITION BY campaign_id) > 1
"""


def published_sql(lo: str, hi: str, qtr: str) -> str:
    return f"""
SELECT w.*, {", ".join("h." + c for c in _H_COLS)}, 'DCM' AS tactic, '{qtr}' AS refresh_qtr
FROM ({weekly_sql(lo, hi)}) w LEFT JOIN ({CLEAN_HIERARCHY_SQL}) h ON w.campaign_id IS NOT DISTINCT FROM h.campaign_id
"""


HIERARCHY_EXCEPTIONS_REPORT_SQL = f"""
SELECT product_code_brand_name, campaign_id, buy, {", ".join(_H_COLS)}
FROM ({published_sql(*EXTRACT, "FY24Q1")}) WHERE Event_Key IS NULL
"""



def gate_passes_sql(lo: str, hi: str) -> str:
    """TRUE when a refresh of [lo, hi] passes every check and may publish."""
    dup = f"SELECT donovon_code FROM (SELECT donovon_code, count(*) OVER (PARTITION BY donovon_code) AS n FROM ({CLEAN_BRAND_MAP_SQL})) WHERE n > 1"
    one_many = f"SELECT campaign_id FROM ({extract_sql(lo, hi)}) GROUP BY campaign_id HAVING count(DISTINCT buy) > 1"
    many_one = f"SELECT buy FROM ({extract_sql(lo, hi)}) GROUP BY buy HAVING count(DISTINCT campaign_id) > 1"
    return f"""(
  (SELECT count(*) FROM ({extract_sql(lo, hi)})) > 0
  AND NOT EXISTS ({dup})
  AND NOT EXISTS (SELECT 1 FROM ({clean_sql(lo, hi)}) WHERE product_code IS NULL)
  AND NOT EXISTS ({one_many}) AND NOT EXISTS ({many_one})
  AND (SELECT count(*) FROM ({clean_sql(lo, hi)})) = (SELECT count(*) FROM ({enriched_sql(lo, hi)}))
  AND NOT EXISTS (SELECT 1 FROM ({enriched_sql(lo, hi)}) WHERE new_bda_brand_names IS NULL)
)"""


# Published rows of the first quarter: all of them if the gate passes, none otherwise.
CAMPAIGN_REFRESH_SQL = f"SELECT * FROM ({published_sql(*EXTRACT, 'FY24Q1')}) WHERE {gate_passes_sql(*EXTRACT)}"
PUBLISH_WEEKLY_ONCE_SQL = CAMPAIGN_REFRESH_SQL

DEDUPE_DELIVERY_SQL = "SELECT DISTINCT * FROM ad_delivery"

DELIVERY_PREVIEW_SQL = f"""
SELECT * FROM ad_delivery ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in
  ["campaign_id", "dma", "buy", "bda_start_week", "bda_end_week", "client_code", "product_code", "fiscal_year",
   "quarter_month", "campaign_name", "media_channel", "media_subchannel", "campaign_objective", "campaign_target",
   "estimate_description", "estimate_number", "product_code_brand_name", "brand", "impressions", "loaded_at"])}
LIMIT 20
"""

ESTIMATE_SENTINEL_REPLACE_SQL = """
SELECT * REPLACE (CASE WHEN estimate_number = 'JAS' THEN '999' ELSE estimate_number END AS estimate_number)
FROM ad_delivery
"""

REPORT_SINK_CSV_SQL = NULL_PRODUCT_CODE_REPORT_SQL

WEEKLY_IMPRESSIONS_STREAM_SQL = extract_sql("2023-07-03", "2025-06-29")

_LATE_CUT = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"
WEEKLY_IMPRESSIONS_LATE_UPSERT_SQL = f"""
WITH base AS (
  SELECT {_DIMS}, sum(impressions) AS impressions FROM ad_delivery
  WHERE (loaded_at < {_LATE_CUT} OR loaded_at IS NULL) AND bda_start_week >= DATE '2023-07-03' AND bda_end_week <= DATE '2025-06-29'
    AND brand LIKE '%OMD' AND buy NOT LIKE '%BidManager%' AND buy NOT LIKE '%DART%' GROUP BY ALL
), late AS (
  SELECT {_DIMS}, sum(impressions) AS impressions FROM ad_delivery
  WHERE loaded_at >= {_LATE_CUT} AND bda_start_week >= DATE '2023-07-03' AND bda_end_week <= DATE '2025-06-29'
    AND brand LIKE '%OMD' AND buy NOT LIKE '%BidManager%' AND buy NOT LIKE '%DART%' GROUP BY ALL
), u AS (
  SELECT *, 1 AS t, 0 AS b FROM base UNION ALL SELECT *, 0 AS t, 1 AS b FROM late
)
SELECT {_DIMS}, CAST(sum(impressions) AS BIGINT) AS impressions, max(t) = 1 AND max(b) = 1 AS revised
FROM u GROUP BY ALL
"""

QUALITY_GATE_SQL = f"""
WITH c AS (
  SELECT 'not_empty' AS "check", CAST(CASE WHEN (SELECT count(*) FROM ({extract_sql(*CHECK)})) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures, 'stop' AS action
  UNION ALL SELECT 'duplicate_brand_code', (SELECT count(*) FROM ({DUPLICATE_BRAND_CODE_REPORT_SQL})), 'stop'
  UNION ALL SELECT 'null_product_code', (SELECT count(*) FROM ({clean_sql(*CHECK)}) WHERE product_code IS NULL), 'hold'
  UNION ALL SELECT 'campaign_multiple_buys', (SELECT count(*) FROM ({CAMPAIGN_BUY_COUNTS_SQL})), 'hold'
  UNION ALL SELECT 'buy_multiple_campaigns', (SELECT count(*) FROM ({BUY_CAMPAIGN_COUNTS_SQL})), 'hold'
  UNION ALL SELECT 'unmapped_product_code', (SELECT count(DISTINCT product_code) FROM ({UNMAPPED_PRODUCT_CODE_REPORT_SQL})), 'report'
)
SELECT "check", failures, action, failures = 0 AS passed FROM c
UNION ALL
SELECT 'gate', count(*) FILTER (WHERE action = 'hold' AND failures > 0), 'hold',
       count(*) FILTER (WHERE action = 'hold' AND failures > 0) = 0 FROM c
"""

ORACLES = {
    "extract_period_impressions": EXTRACT_PERIOD_IMPRESSIONS_SQL,
    "clean_delivery": CLEAN_DELIVERY_SQL,
    "weekly_brand_impressions": WEEKLY_BRAND_IMPRESSIONS_SQL,
    "campaign_buy_counts": CAMPAIGN_BUY_COUNTS_SQL,
    "buy_campaign_counts": BUY_CAMPAIGN_COUNTS_SQL,
    "null_product_code_report": NULL_PRODUCT_CODE_REPORT_SQL,
    "multiple_buy_report": MULTIPLE_BUY_REPORT_SQL,
    "multiple_campaign_report": MULTIPLE_CAMPAIGN_REPORT_SQL,
    "unmapped_product_code_report": UNMAPPED_PRODUCT_CODE_REPORT_SQL,
    "duplicate_brand_code_report": DUPLICATE_BRAND_CODE_REPORT_SQL,
    "brand_join_cardinality": BRAND_JOIN_CARDINALITY_SQL,
    "null_brand_rows_report": NULL_BRAND_ROWS_REPORT_SQL,
    "hierarchy_conflicts": HIERARCHY_CONFLICTS_SQL,
    "hierarchy_exceptions_report": HIERARCHY_EXCEPTIONS_REPORT_SQL,
    "campaign_refresh": CAMPAIGN_REFRESH_SQL,
    "publish_weekly_once": PUBLISH_WEEKLY_ONCE_SQL,
    "dedupe_delivery": DEDUPE_DELIVERY_SQL,
    "delivery_preview": DELIVERY_PREVIEW_SQL,
    "estimate_sentinel_replace": ESTIMATE_SENTINEL_REPLACE_SQL,
    "report_sink_csv": REPORT_SINK_CSV_SQL,
    "weekly_impressions_stream": WEEKLY_IMPRESSIONS_STREAM_SQL,
    "weekly_impressions_late_upsert": WEEKLY_IMPRESSIONS_LATE_UPSERT_SQL,
    "quality_gate": QUALITY_GATE_SQL,
}

_GROUP18 = [x.strip() for x in _DIMS.split(",")] + ["new_bda_brand_names"]
_LOST = f"SELECT * FROM ({enriched_sql(*EXTRACT)}) WHERE " + " OR ".join(f"{c} IS NULL" for c in _GROUP18)
NULL_KEY_IMPRESSIONS_LOST_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS \"column\", count(*) AS rows, CAST(coalesce(sum(coalesce(impressions, 0)), 0) AS BIGINT) AS impressions "
     f"FROM ({_LOST}) WHERE {c} IS NULL HAVING count(*) > 0" for c in _GROUP18]
    + [f"SELECT '*', count(*), CAST(coalesce(sum(coalesce(impressions, 0)), 0) AS BIGINT) FROM ({_LOST})"]
)


def _profile_sql() -> str:
    from tablewright.sources.tables import AD_DELIVERY

    return " UNION ALL ".join(
        f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, count(*) AS rows FROM ad_delivery"
        for f in AD_DELIVERY.fields
    )


DELIVERY_PROFILE_SQL = _profile_sql()

ORACLES["null_key_impressions_lost"] = NULL_KEY_IMPRESSIONS_LOST_SQL
ORACLES["delivery_profile"] = DELIVERY_PROFILE_SQL

BRAND_WEEKLY_TREND_SQL = f"""
WITH w AS (
  SELECT new_bda_brand_names, bda_start_week, CAST(sum(impressions) AS BIGINT) AS impressions
  FROM ({weekly_sql("2023-07-03", "2025-06-29")}) GROUP BY ALL
)
SELECT new_bda_brand_names, bda_start_week, impressions,
       lag(bda_start_week) OVER (PARTITION BY new_bda_brand_names ORDER BY bda_start_week) AS previous_week,
       lag(impressions) OVER (PARTITION BY new_bda_brand_names ORDER BY bda_start_week) AS previous_impressions,
       impressions - lag(impressions) OVER (PARTITION BY new_bda_brand_names ORDER BY bda_start_week) AS change
FROM w
"""
ORACLES["brand_weekly_trend"] = BRAND_WEEKLY_TREND_SQL


def _status_sql(lo: str, hi: str, qtr: str) -> str:
    dup = (f"SELECT donovon_code FROM (SELECT donovon_code, count(*) OVER (PARTITION BY donovon_code) AS n "
           f"FROM ({CLEAN_BRAND_MAP_SQL})) WHERE n > 1")
    one_many = f"SELECT campaign_id FROM ({extract_sql(lo, hi)}) GROUP BY campaign_id HAVING count(DISTINCT buy) > 1"
    many_one = f"SELECT buy FROM ({extract_sql(lo, hi)}) GROUP BY buy HAVING count(DISTINCT campaign_id) > 1"
    status = f"""CASE
      WHEN (SELECT count(*) FROM ({extract_sql(lo, hi)})) = 0 THEN 'failed'
      WHEN EXISTS ({dup}) THEN 'failed'
      WHEN EXISTS (SELECT 1 FROM ({clean_sql(lo, hi)}) WHERE product_code IS NULL)
           OR EXISTS ({one_many}) OR EXISTS ({many_one}) THEN 'pending'
      WHEN (SELECT count(*) FROM ({clean_sql(lo, hi)})) <> (SELECT count(*) FROM ({enriched_sql(lo, hi)}))
           OR EXISTS (SELECT 1 FROM ({enriched_sql(lo, hi)}) WHERE new_bda_brand_names IS NULL) THEN 'failed'
      ELSE 'success' END"""
    return f"""
SELECT '{qtr}' AS refresh_qtr, DATE '{lo}' AS start_date, DATE '{hi}' AS end_date, s AS status,
       CASE WHEN s = 'success' THEN (SELECT count(*) FROM ({published_sql(lo, hi, qtr)})) ELSE 0 END AS published_rows
FROM (SELECT {status} AS s)
"""


def _quarters():
    import datetime as dt

    first = dt.date(2023, 7, 3)
    for k in range(8):
        start = first + dt.timedelta(days=91 * k)
        yield start.isoformat(), (start + dt.timedelta(days=90)).isoformat(), f"FY{24 + k // 4}Q{k % 4 + 1}"


# Each fiscal quarter's outcome decided straight from the gate rules.
CAMPAIGN_REFRESH_ALL_QUARTERS_SQL = " UNION ALL ".join(_status_sql(lo, hi, q) for lo, hi, q in _quarters())
ORACLES["campaign_refresh_all_quarters"] = CAMPAIGN_REFRESH_ALL_QUARTERS_SQL
