"""Headers of delivered text files are checked before their rows are read. All files are made up for the tests."""

import os

import pytest

from tablewright.plans.campaign import read_hierarchy_file
from tablewright.sources.csv import UnexpectedHeader, scan_delivered_csv

HEADER = " campaign_id\t,Event_Key ,Event_Name,Hispanic,Campaign,Chapter,Brand_chapter,MT_brand,buy,product_code_brand_name"


def written(folder, *files):
    for k, text in enumerate(files):
        with open(os.path.join(folder, f"part-{k}.csv"), "w") as f:
            f.write(text)
    return folder


def test_hierarchy_file_is_cleaned(spark, scratch_dir):
    rows = [
        '7,0012,"  An ""Event"" ",N,NA, NA ,nan,"",b,p',
        '7,0012,"An ""Event""",N,NULL,NA ,None,,other,p',
        "NA,NA,NA,NA,NA,NA,NA,NA,b,p",
        '8,"NA",x,Y,"two\nlines",c,d,e,b,p',
    ]
    found = read_hierarchy_file(spark, written(scratch_dir, "\n".join([HEADER, *rows]) + "\n"))
    assert found.schema["campaign_id"].dataType.simpleString() == "bigint"
    assert sorted(map(tuple, found.collect())) == [
        (7, "0012", 'An "Event"', "N", None, "NA", None, None), (8, None, "x", "Y", "two\nlines", "c", "d", "e")]


@pytest.mark.parametrize("header, error", [
    (" a ,b\t,A", ValueError),      # two names that differ in case and padding only
    ("a,b,b", ValueError),
    ("a,bb", UnexpectedHeader),     # a renamed column
    ("a", UnexpectedHeader),
    ("", UnexpectedHeader),
])
def test_headers_that_stop_the_read(spark, scratch_dir, header, error):
    rows = ",".join("1" * len(header.split(",")))
    with pytest.raises(error):
        scan_delivered_csv(spark, written(scratch_dir, f"{header}\n{rows}\n" if header else ""), ["a", "b"])


def test_columns_are_found_by_name_and_extra_ones_dropped(spark, scratch_dir):
    path = written(scratch_dir, "﻿extra, b ,a\n1,2,03\n4,n/a,\n")
    for line_breaks in (True, False):
        assert [tuple(r) for r in scan_delivered_csv(spark, path, ["a", "b"], line_breaks=line_breaks).collect()] == [("03", "2"), (None, None)]


def test_part_files_must_share_their_header(spark, scratch_dir):
    path = written(scratch_dir, "a,b\n1,2\n", "b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        scan_delivered_csv(spark, path, ["a", "b"]).collect()
