import pytest

from tablewright.plans import enrollment as E
from tablewright.plans import enrollment_sql as SQL
from tablewright.plans import headers as H
from tablewright.plans import headers_sql as HSQL
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(SQL.ORACLES))
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(getattr(E, name)(spark, sf_dir), duck(sf_dir), SQL.ORACLES[name])


def test_classify_files_matches_reference_sql(spark, sf_dir):
    assert_same(H.classify_files(spark, sf_dir), duck(sf_dir), HSQL.CLASSIFY_FILES_SQL)


def test_trend_prediction_held_out_accuracy(spark, sf_dir):
    from tablewright.sources.tables import read_table

    preds = E.predict_trends(E.conform_enrollment(read_table(spark, sf_dir, "enrollment_trends")))
    row = E.trend_accuracy(preds).collect()[0]
    assert row["scored_rows"] > 0
    assert row["accuracy"] >= 0.70
