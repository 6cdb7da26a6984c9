"""Stop-and-restart and replay laws of the incremental jobs."""

import glob
import os
import shutil
from collections import Counter

from tablewright.sources.tables import ENROLLMENT_TRENDS
from tablewright.operators.delivery import extract_period_impressions
from tablewright.plans import enrollment as E
from tablewright.sources.tables import read_table
from tablewright.streaming import weekly as W


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_delivery(spark, sf_dir, landing, parts=4):
    """Write the delivery table as several files, as they would land one by one."""
    staged = os.path.join(landing, "_staged")
    read_table(spark, sf_dir, "ad_delivery").repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def test_stream_restarts_without_loss_or_double_count(spark, small_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    files = split_delivery(spark, small_dir, scratch_dir)
    result = os.path.join(scratch_dir, "result")
    for i, f in enumerate(files[:2]):
        shutil.copy(f, os.path.join(landing, f"delivery_{i}.parquet"))
    W.start_weekly_stream(spark, landing, result, max_files_per_trigger=1).awaitTermination()
    # A replayed batch: drop the last commit record so the batch runs again.
    commits = sorted(glob.glob(os.path.join(result, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, os.path.join(landing, f"delivery_{i}.parquet"))
    W.start_weekly_stream(spark, landing, result, max_files_per_trigger=1).awaitTermination()
    expected = extract_period_impressions(read_table(spark, small_dir, "ad_delivery"), *W.WHOLE_SPAN)
    assert rows(W.read_weekly_stream(spark, result)) == rows(expected)


def test_late_batch_applied_twice_changes_nothing(spark, small_dir, scratch_dir):
    delivery = read_table(spark, small_dir, "ad_delivery")
    cut = "2024-07-01T00:00:00Z"
    W.publish_base_table(W.late_rows_extract(delivery, cut, after=False), scratch_dir)
    late = W.late_rows_extract(delivery, cut, after=True)
    assert W.apply_late_batch(late, scratch_dir, "b1")
    first = rows(W.read_table_version(spark, scratch_dir))
    assert not W.apply_late_batch(late, scratch_dir, "b1")
    assert rows(W.read_table_version(spark, scratch_dir)) == first
    merged = W.read_table_version(spark, scratch_dir)
    whole = extract_period_impressions(delivery, *W.WHOLE_SPAN)
    assert rows(merged.drop("revised")) == rows(whole)


def test_batch_load_resumes_after_stop(spark, small_dir, scratch_dir):
    raw = read_table(spark, small_dir, "enrollment_trends")
    first = E.load_enrollment_batches(raw, scratch_dir, stop_after=3)
    assert len(first) == 3
    rest = E.load_enrollment_batches(raw, scratch_dir)
    assert not set(first) & set(rest)
    assert E.load_enrollment_batches(raw, scratch_dir) == []
    got = E.read_loaded_table(spark, scratch_dir)
    want = E.conform_enrollment(raw, keep_batch=True)
    assert rows(got) == rows(want)
    quarantined = E.read_quarantine(spark, scratch_dir).drop("Load_Batch")
    assert rows(quarantined) == rows(E.enrollment_failures(raw))


def test_late_upsert_keeps_rows_without_load_time(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    delivery = read_table(spark, odd, "ad_delivery")
    cut = "2024-07-01T00:00:00Z"
    W.publish_base_table(W.late_rows_extract(delivery, cut, after=False), scratch_dir)
    W.apply_late_batch(W.late_rows_extract(delivery, cut, after=True), scratch_dir, "late")
    merged = W.read_table_version(spark, scratch_dir).drop("revised")
    assert rows(merged) == rows(extract_period_impressions(delivery, *W.WHOLE_SPAN))


def test_empty_and_missing_batch_names_stay_apart(spark, scratch_dir):
    columns = ENROLLMENT_TRENDS.fieldNames()
    rows = [tuple({"Load_Batch": name, "County": county}.get(c) for c in columns) for name, county in (("", "a"), (None, "b"), ("x/y=1", "c"))]
    E.load_enrollment_batches(spark.createDataFrame(rows, ENROLLMENT_TRENDS), scratch_dir)
    assert {(r.Load_Batch, r.County) for r in E.read_loaded_table(spark, scratch_dir).collect()} == {("", "a"), (None, "b"), ("x/y=1", "c")}
