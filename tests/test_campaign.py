import pytest

from tablewright.plans import campaign as C
from tablewright.plans import campaign_sql as SQL
from tablewright.plans import streams
from tests.oracle import assert_same, duck

ORDERED = {"delivery_preview"}
MODULES = {"weekly_impressions_stream": streams, "weekly_impressions_late_upsert": streams}


@pytest.mark.parametrize("name", sorted(SQL.ORACLES))
def test_matches_reference_sql(spark, sf_dir, name):
    job = getattr(MODULES.get(name, C), name)
    assert_same(job(spark, sf_dir), duck(sf_dir), SQL.ORACLES[name], ordered=name in ORDERED)
