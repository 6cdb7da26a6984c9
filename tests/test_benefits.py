import os

import pytest

from tablewright.plans import benefits as B
from tablewright.plans import benefits_sql as SQL
from tests.oracle import assert_same, duck

CASES = [
    ("benefit_score_ssbci", SQL.BENEFIT_SCORE_SSBCI_SQL),
    ("benefit_score_uf", SQL.BENEFIT_SCORE_UF_SQL),
    ("benefit_score_vbid", SQL.BENEFIT_SCORE_VBID_SQL),
    ("benefit_score_multi_year", SQL.BENEFIT_SCORE_MULTI_YEAR_SQL),
    ("benefit_score_all_programs", SQL.BENEFIT_SCORE_ALL_PROGRAMS_SQL),
    ("top_plans_per_county", SQL.TOP_PLANS_PER_COUNTY_SQL),
    ("county_position_weights", SQL.COUNTY_POSITION_WEIGHTS_SQL),
    ("plan_flag_totals", SQL.PLAN_FLAG_TOTALS_SQL),
    ("prevalence_long", SQL.PREVALENCE_LONG_SQL),
    ("counties_without_prevalence", SQL.COUNTIES_WITHOUT_PREVALENCE_SQL),
    ("mask_normalize_ssbci", SQL.MASK_NORMALIZE_SSBCI_SQL),
    ("mask_decode_uf", SQL.MASK_DECODE_UF_SQL),
    ("mask_decode_vbid_legacy", SQL.MASK_DECODE_VBID_LEGACY_SQL),
    ("mask_invalid_rows", SQL.MASK_INVALID_ROWS_SQL),
    ("landscape_plans_without_benefits", SQL.LANDSCAPE_PLANS_WITHOUT_BENEFITS_SQL),
    ("benefit_duplicate_keys", SQL.BENEFIT_DUPLICATE_KEYS_SQL),
    ("retype_masks_via_csv", SQL.RETYPE_MASKS_VIA_CSV_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same(getattr(B, name)(spark, sf_dir), duck(sf_dir), sql)


def test_mask_value_counts_ordered(spark, sf_dir):
    assert_same(B.mask_value_counts(spark, sf_dir), duck(sf_dir), SQL.MASK_VALUE_COUNTS_SQL, ordered=True)


def test_scores_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(B.benefit_score_ssbci(spark, odd), duck(odd), SQL.BENEFIT_SCORE_SSBCI_SQL)


def test_county_score_summary(spark, sf_dir):
    assert_same(B.county_score_summary(spark, sf_dir), duck(sf_dir), SQL.COUNTY_SCORE_SUMMARY_SQL)


def test_plan_score_changes(spark, sf_dir):
    assert_same(B.plan_score_changes(spark, sf_dir), duck(sf_dir), SQL.PLAN_SCORE_CHANGES_SQL)
