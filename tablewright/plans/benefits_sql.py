"""Reference SQL (DuckDB dialect) for the benefit-scoring jobs.

Each statement computes its job's result the slow, literal way: it expands
every landscape row by every matching benefit row and every position, and
sums. Tests run it over the same tables to check the factored Spark plans.
"""

from __future__ import annotations


def _normalized(col: str, width: int, legacy: bool) -> str:
    digits = (
        f"(CASE WHEN ltrim(regexp_replace(coalesce({col}, '0'), '\\.0$', ''), '0') = '' THEN '0' "
        f"ELSE ltrim(regexp_replace(coalesce({col}, '0'), '\\.0$', ''), '0') END)"
    )
    if legacy:
        return (
            f"(CASE WHEN length({digits}) = {width} THEN {digits} "
            f"ELSE lpad({digits}, CAST(greatest({width - 1}, length({digits})) AS INTEGER), '0') || '0' END)"
        )
    return f"lpad({digits}, CAST(greatest({width}, length({digits})) AS INTEGER), '0')"


def _score_sql(sheet: str, mask: str, width: int, score: str, legacy: bool, year_filter: str) -> str:
    pos_cols = ",\n       ".join(
        f"coalesce(sum(CASE WHEN i = {i} THEN v END), 0)::DOUBLE AS pos_{i}" for i in range(1, width + 1)
    )
    return f"""
WITH land AS (
  SELECT State, County, key_segment1 AS bid_id, Year FROM plan_landscape {year_filter}
), ben AS (
  SELECT bid_id, Year, pbp_vbid_group_id AS g, {_normalized(mask, width, legacy)} AS m FROM plan_benefits
), mp AS (
  SELECT CAST(substr(cp.pos_add_ben, 5) AS INTEGER) AS i, cn.CMS_data AS cond
  FROM condition_positions cp JOIN condition_names cn ON cp."Index" = cn."Index"
  WHERE cp.sheet = '{sheet}'
), prev AS (
  SELECT State, County, cond, val FROM (SELECT DISTINCT * FROM county_prevalence)
  UNPIVOT INCLUDE NULLS (val FOR cond IN (COLUMNS(* EXCLUDE (State, County))))
), w AS (
  SELECT p.State, p.County, mp.i, sum(coalesce(p.val, 0)) AS w
  FROM prev p JOIN mp ON p.cond = mp.cond GROUP BY ALL
), joined AS (
  SELECT l.State, l.County, l.bid_id, l.Year, b.g, b.m
  FROM land l LEFT JOIN ben b ON l.bid_id = b.bid_id AND l.Year = b.Year
), cells AS (
  SELECT j.State, j.County, j.bid_id, j.Year, r.i,
         CASE WHEN substr(j.m, r.i, 1) = '1' THEN 1 ELSE 0 END * coalesce(w.w, 0) AS v
  FROM joined j CROSS JOIN range(1, {width + 1}) r(i)
  LEFT JOIN w ON w.State = j.State AND w.County = j.County AND w.i = r.i
), pos AS (
  SELECT State, County, bid_id, Year,
       {pos_cols}
  FROM cells GROUP BY State, County, bid_id, Year
), pairs AS (
  SELECT State, County, bid_id, Year,
         CAST(coalesce(sum(g), 0) AS BIGINT) AS gsum,
         coalesce(string_agg(m, '' ORDER BY g, m), '0') AS masks
  FROM (SELECT DISTINCT State, County, bid_id, Year, g, m FROM joined)
  GROUP BY ALL
)
SELECT pos.State, pos.County, pos.bid_id, pos.Year, pairs.gsum AS pbp_vbid_group_id,
       pairs.masks AS {mask},
       {", ".join(f"pos_{i}" for i in range(1, width + 1))},
       ({" + ".join(f"pos_{i}" for i in range(1, width + 1))}) AS {score}
FROM pos JOIN pairs USING (State, County, bid_id, Year)
"""


BENEFIT_SCORE_SSBCI_SQL = _score_sql(
    "ssbci", "pbp_b19b_states_ehc_ssbci", 20, "No_of_chronic_states_ssbci", False, "WHERE Year = 2024"
)
BENEFIT_SCORE_UF_SQL = _score_sql(
    "uf", "pbp_b19b_states_ehc_uf", 14, "No_of_chronic_states_uf", False, "WHERE Year = 2024"
)
BENEFIT_SCORE_VBID_SQL = _score_sql(
    "vbid", "pbp_b19b_states_ehc_vbd", 11, "No_of_chronic_states_vbid", True, "WHERE Year = 2024"
)
BENEFIT_SCORE_MULTI_YEAR_SQL = _score_sql(
    "ssbci", "pbp_b19b_states_ehc_ssbci", 20, "No_of_chronic_states_ssbci", False, ""
)

BENEFIT_SCORE_ALL_PROGRAMS_SQL = f"""
WITH s AS ({BENEFIT_SCORE_SSBCI_SQL}), u AS ({BENEFIT_SCORE_UF_SQL}), v AS ({BENEFIT_SCORE_VBID_SQL})
SELECT s.State, s.County, s.bid_id, s.No_of_chronic_states_ssbci, u.No_of_chronic_states_uf,
       v.No_of_chronic_states_vbid,
       s.No_of_chronic_states_ssbci + u.No_of_chronic_states_uf + v.No_of_chronic_states_vbid AS total_score
FROM s JOIN u USING (State, County, bid_id) JOIN v USING (State, County, bid_id)
"""

TOP_PLANS_PER_COUNTY_SQL = f"""
WITH s AS ({BENEFIT_SCORE_SSBCI_SQL}),
r AS (
  SELECT a.State, a.County, a.bid_id, a.No_of_chronic_states_ssbci AS score,
         CAST(1 + (SELECT count(*) FROM s b WHERE b.State = a.State AND b.County = a.County
                   AND b.No_of_chronic_states_ssbci > a.No_of_chronic_states_ssbci) AS INTEGER) AS rank
  FROM s a
)
SELECT * FROM r WHERE rank <= 3 AND score > 0
"""

COUNTY_POSITION_WEIGHTS_SQL = """
WITH mp AS (
  SELECT CAST(substr(cp.pos_add_ben, 5) AS INTEGER) AS i, cn.CMS_data AS cond
  FROM condition_positions cp JOIN condition_names cn ON cp."Index" = cn."Index"
  WHERE cp.sheet = 'ssbci'
), prev AS (
  SELECT State, County, cond, val FROM county_prevalence
  UNPIVOT INCLUDE NULLS (val FOR cond IN (COLUMNS(* EXCLUDE (State, County))))
), keys AS (SELECT DISTINCT State, County FROM county_prevalence)
SELECT k.State, k.County, CAST(r.i AS INTEGER) AS position,
       CAST(coalesce((SELECT sum(coalesce(p.val, 0)) FROM prev p JOIN mp ON p.cond = mp.cond
                      WHERE p.State = k.State AND p.County = k.County AND mp.i = r.i), 0) AS DOUBLE) AS weight
FROM keys k CROSS JOIN range(1, 21) r(i)
"""

PLAN_FLAG_TOTALS_SQL = f"""
WITH ben AS (
  SELECT bid_id, Year, pbp_vbid_group_id AS g, {_normalized("pbp_b19b_states_ehc_ssbci", 20, False)} AS m
  FROM plan_benefits
)
SELECT bid_id, Year, count(*) AS n_rows,
       [{", ".join(f"CAST(sum(CASE WHEN substr(m, {i}, 1) = '1' THEN 1 ELSE 0 END) AS BIGINT)" for i in range(1, 21))}]
         AS flag_counts,
       (SELECT CAST(sum(g2) AS BIGINT) FROM (SELECT DISTINCT g AS g2, m AS m2 FROM ben b2
          WHERE b2.bid_id = ben.bid_id AND b2.Year = ben.Year)) AS group_id_sum,
       (SELECT string_agg(m2, '' ORDER BY g2, m2) FROM (SELECT DISTINCT g AS g2, m AS m2 FROM ben b2
          WHERE b2.bid_id = ben.bid_id AND b2.Year = ben.Year)) AS masks
FROM ben GROUP BY bid_id, Year
"""

PREVALENCE_LONG_SQL = """
SELECT State, County, condition, value FROM county_prevalence
UNPIVOT INCLUDE NULLS (value FOR condition IN (COLUMNS(* EXCLUDE (State, County))))
"""

COUNTIES_WITHOUT_PREVALENCE_SQL = """
SELECT State, County, count(*) AS landscape_rows, count(DISTINCT key_segment1) AS plans
FROM plan_landscape l
WHERE NOT EXISTS (SELECT 1 FROM county_prevalence p WHERE p.State = l.State AND p.County = l.County)
GROUP BY State, County
"""

MASK_NORMALIZE_SSBCI_SQL = f"""
SELECT bid_id, Year, pbp_vbid_group_id, pbp_b19b_states_ehc_ssbci AS raw,
       {_normalized("pbp_b19b_states_ehc_ssbci", 20, False)} AS mask
FROM plan_benefits
"""


def _decode_sql(col: str, width: int, legacy: bool) -> str:
    flags = ", ".join(
        f"CASE substr(mask, {i}, 1) WHEN '1' THEN 1 WHEN '0' THEN 0 END" for i in range(1, width + 1)
    )
    return f"""
SELECT bid_id, Year, pbp_vbid_group_id, mask, [{flags}]::INTEGER[] AS flags
FROM (SELECT bid_id, Year, pbp_vbid_group_id, {_normalized(col, width, legacy)} AS mask FROM plan_benefits)
"""


MASK_DECODE_UF_SQL = _decode_sql("pbp_b19b_states_ehc_uf", 14, False)
MASK_DECODE_VBID_LEGACY_SQL = _decode_sql("pbp_b19b_states_ehc_vbd", 11, True)

MASK_VALUE_COUNTS_SQL = f"""
SELECT {_normalized("pbp_b19b_states_ehc_ssbci", 20, False)} AS mask, count(*) AS n
FROM plan_benefits GROUP BY 1 ORDER BY n DESC, mask
"""

MASK_INVALID_ROWS_SQL = """
SELECT bid_id, Year, pbp_vbid_group_id, "column", value FROM plan_benefits
UNPIVOT (value FOR "column" IN (pbp_b19b_states_ehc_ssbci, pbp_b19b_states_ehc_uf, pbp_b19b_states_ehc_vbd))
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]+(\\.0)?')
"""

LANDSCAPE_PLANS_WITHOUT_BENEFITS_SQL = """
SELECT key_segment1, Year, count(DISTINCT (State, County)) AS counties, count(*) AS landscape_rows
FROM plan_landscape l
WHERE NOT EXISTS (SELECT 1 FROM plan_benefits b WHERE b.bid_id = l.key_segment1 AND b.Year = l.Year)
GROUP BY key_segment1, Year
"""

BENEFIT_DUPLICATE_KEYS_SQL = """
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY bid_id, Year, pbp_vbid_group_id) AS occurrences FROM plan_benefits
) WHERE occurrences > 1
"""

RETYPE_MASKS_VIA_CSV_SQL = "SELECT * FROM plan_benefits"

COUNTY_SCORE_SUMMARY_SQL = f"""
SELECT State, County, count(*) AS plans, count(*) FILTER (WHERE No_of_chronic_states_ssbci > 0) AS plans_scoring,
       max(No_of_chronic_states_ssbci) AS best_score, avg(No_of_chronic_states_ssbci) AS mean_score
FROM ({BENEFIT_SCORE_SSBCI_SQL}) GROUP BY State, County
"""

PLAN_SCORE_CHANGES_SQL = f"""
SELECT State, County, bid_id, Year, No_of_chronic_states_ssbci AS score,
       lag(Year) OVER (PARTITION BY State, County, bid_id ORDER BY Year) AS previous_year,
       lag(No_of_chronic_states_ssbci) OVER (PARTITION BY State, County, bid_id ORDER BY Year) AS previous_score,
       No_of_chronic_states_ssbci - lag(No_of_chronic_states_ssbci) OVER (PARTITION BY State, County, bid_id ORDER BY Year) AS change
FROM ({BENEFIT_SCORE_MULTI_YEAR_SQL})
"""
