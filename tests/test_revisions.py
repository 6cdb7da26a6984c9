"""Revising a published quarter: one switch for both copies, and a report of what changed.

All delivery rows are made up for the tests.
"""

import datetime as dt

import pytest

from tablewright.plans import campaign as C
from tablewright.sources import publish as P
from tests_support import PARAMS, delivery_rows, tables

LATE = {"impressions": 12}


def revise(spark, layout, **patches):
    return C.revise_refresh(*tables(spark, delivery_rows(**patches)), PARAMS, layout)


def both_copies(spark, layout, qtr="T1"):
    return [sorted(r.impressions for r in P.read_published(spark, layout.destinations, qtr, copy=k).collect()) for k in (0, 1)]


def test_revision_replaces_both_copies_and_reports_changes(spark, scratch_dir):
    layout = C.RefreshLayout(scratch_dir)
    C.run_refresh(*tables(spark, delivery_rows()), PARAMS, layout)
    C.run_refresh(*tables(spark, delivery_rows()), dict(PARAMS, refresh_qtr="T2"), layout)
    result, changes = revise(spark, layout, r1=LATE)
    assert (result.status, result.published_rows) == ("success", 2)
    assert [tuple(r) for r in changes.collect()] == [(1, dt.date(2024, 1, 8), 5, 12, 7)]
    assert both_copies(spark, layout) == [[10, 12]] * 2
    assert both_copies(spark, layout, "T2") == [[5, 10]] * 2
    assert revise(spark, layout, r1=LATE)[1].count() == 0
    assert revise(spark, layout)[1].collect()[0].change == -7
    assert C.run_refresh(*tables(spark, delivery_rows()), PARAMS, layout).status == "failed"


@pytest.mark.parametrize("stop", ["between copies", "before the switch"])
def test_stopped_revision_leaves_the_old_rows_in_both_copies(spark, scratch_dir, monkeypatch, stop):
    layout = C.RefreshLayout(scratch_dir)
    C.run_refresh(*tables(spark, delivery_rows()), PARAMS, layout)

    def stopped(*args):
        raise InterruptedError(stop)

    with monkeypatch.context() as patch:
        patch.setattr(*((C, "_report_exceptions") if stop == "between copies" else (P, "make_folder")), stopped)
        with pytest.raises(InterruptedError):
            revise(spark, layout, r1=LATE)
    assert both_copies(spark, layout) == [[5, 10]] * 2
    assert revise(spark, layout, r1=LATE)[1].count() == 1
    assert both_copies(spark, layout) == [[10, 12]] * 2


def test_revision_that_fails_a_check_changes_nothing(spark, scratch_dir):
    layout = C.RefreshLayout(scratch_dir)
    C.run_refresh(*tables(spark, delivery_rows()), PARAMS, layout)
    result, changes = revise(spark, layout, r1={"product_code": None, "impressions": 99})
    assert result.status == "pending" and changes.count() == 0
    assert both_copies(spark, layout) == [[5, 10]] * 2


def test_revision_of_an_unpublished_quarter_publishes_it(spark, scratch_dir):
    layout = C.RefreshLayout(scratch_dir)
    changes = revise(spark, layout)[1].collect()
    assert sorted((r.before, r.after) for r in changes) == [(0, 5), (0, 10)]
    assert both_copies(spark, layout) == [[5, 10]] * 2


def test_exceptions_are_reported_before_the_guarded_copy(spark, scratch_dir, monkeypatch):
    layout = C.RefreshLayout(scratch_dir)
    seen = []

    def look(spark, result, layout, folder):
        seen.append(P.is_published(spark, layout.destinations, "T1"))

    monkeypatch.setattr(C, "_report_exceptions", look)
    C.run_refresh(*tables(spark, delivery_rows()), PARAMS, layout)
    assert seen == [False] and P.is_published(spark, layout.destinations, "T1")


def test_late_rows_of_the_first_quarter(spark, sf_dir, scratch_dir):
    changes = C.refresh_revision(spark, sf_dir, out_root=scratch_dir)
    assert changes.where("after != before + change OR change = 0").count() == 0
    layout = C.RefreshLayout(scratch_dir)
    whole = C.campaign_refresh(spark, sf_dir)
    assert sorted(map(str, C.published_or_empty(spark, layout, "FY24Q1").collect())) == sorted(map(str, whole.collect()))
    assert changes.count() > 0
