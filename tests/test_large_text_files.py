"""Headed text files are read by many tasks, and their rows stay whole."""

import pytest

from tablewright.sources import csv


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_file_is_split_between_tasks(spark, scratch_dir, small_splits):
    rows = [(f"00{i}", 'a "b", c ' if i % 3 else None) for i in range(20_000)]
    path = csv.sink_csv(spark.createDataFrame(rows, "code string, label string"), f"{scratch_dir}/plain", single_file=True)
    read = csv.scan_csv_strings(spark, path)
    assert read.rdd.getNumPartitions() > 4
    assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("text", ["two\nlines", "carriage\rreturn", "both\r\nof them", 'quote"\n\n"quote'])
def test_line_breaks_in_cells_survive(spark, scratch_dir, small_splits, monkeypatch, text):
    monkeypatch.setattr(csv, "FILE_ROWS", 1000)
    rows = [(str(i), text if i == 4321 else "plain") for i in range(5000)]
    path = csv.sink_csv(spark.createDataFrame(rows, "code string, label string").coalesce(1), f"{scratch_dir}/broken")
    read = csv.scan_csv_strings(spark, path)
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    assert len(read.inputFiles()) == 5
