"""Header stamping laws, file and workbook readers, surrogate keys and the buy sketch."""

import io
import json
import os
import zipfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.corpus import stamp_corpus
from tablewright.operators.schema import assign_sequence
from tablewright.plans import campaign as C
from tablewright.plans import enrollment as E
from tablewright.plans.headers import NOTICE
from tablewright.sources.corpus import scan_file_corpus, write_file_corpus
from tablewright.sources.csv import scan_csv_encoded, sink_csv
from tablewright.sources.tables import read_table
from tablewright.sources.workbook import scan_workbook_sheet

# Made-up files for the test: code, notebooks in several shapes, skipped names.
FILES = [
    ("a/x.py", "print(1)\n"), ("a/y.sh", "#!/bin/sh\r\necho\r\n"), ("a/Dockerfile", "FROM x"),
    ("a/DOCKERFILE", "FROM y"), ("a/z.html", "<p/>"), ("a/s.css", ""), ("a/v.vb", "x"), ("a/README.md", "r"),
    ("a/j.json", "{}"), ("a/MAIN.PY", "m"), ("a/.env", "K=V"), ("a/__init__.py", ""),
    ("a/n1.ipynb", '{"cells": [], "metadata": {"kernel": {"name": "py"}}}'),
    ("a/n2.ipynb", '{"cells": []}'), ("a/n3.ipynb", '{"metadata": {"license": null}}'),
    ("a/n4.ipynb", '{"metadata": [1]}'), ("a/n5.ipynb", '{"cells": ['), ("a/n6.ipynb", "[1, 2]"),
]


def test_stamp_statuses_and_idempotence(spark):
    files = spark.createDataFrame(FILES, "path string, content string")
    once = stamp_corpus(files, NOTICE)
    got = {r.path: r for r in once.collect()}
    assert got["a/x.py"].content == f"# {NOTICE}\nprint(1)\n" and got["a/x.py"].status == "stamped"
    assert got["a/y.sh"].content == f"# {NOTICE}\n#!/bin/sh\r\necho\r\n"
    assert got["a/DOCKERFILE"].status == "stamped"
    assert got["a/z.html"].content.startswith(f"<!-- {NOTICE} -->\n")
    assert got["a/s.css"].content == f"/* {NOTICE} */\n"
    assert (got["a/v.vb"].status, got["a/v.vb"].content) == ("error", "x")
    for skipped in ("a/README.md", "a/j.json", "a/MAIN.PY"):
        assert got[skipped].status == "skipped"
    assert got["a/.env"].status == "stamped" and got["a/__init__.py"].status == "stamped"
    n1 = json.loads(got["a/n1.ipynb"].content)
    assert n1 == {"cells": [], "metadata": {"kernel": {"name": "py"}, "license": NOTICE}}
    assert json.loads(got["a/n2.ipynb"].content)["metadata"] == {"license": NOTICE}
    assert got["a/n3.ipynb"].status == "unchanged"
    assert [got[p].status for p in ("a/n4.ipynb", "a/n5.ipynb", "a/n6.ipynb")] == ["error"] * 3
    twice = {r.path: r for r in stamp_corpus(once.select("path", "content"), NOTICE).collect()}
    assert not [p for p, r in twice.items() if r.status == "stamped"]
    assert all(twice[p].content == got[p].content for p in got)


def test_file_tree_round_trip_keeps_hidden_and_empty_files(spark, scratch_dir):
    files = spark.createDataFrame(FILES, "path string, content string")
    assert write_file_corpus(files, scratch_dir) == len(FILES)
    back = scan_file_corpus(spark, scratch_dir)
    assert Counter(map(tuple, back.collect())) == Counter(FILES)


def _workbook(sheets):
    buf = io.BytesIO()
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>' for i in range(len(sheets)))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}"><si><t>Index</t></si><si><t>pos_add_ben</t></si></sst>')
        for i, rows in enumerate(sheets.values()):
            body = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>' + "".join(
                f'<row r="{r + 2}"><c r="A{r + 2}"><v>{a}.0</v></c><c r="B{r + 2}" t="inlineStr"><is><t>{b}</t></is></c></row>'
                for r, (a, b) in enumerate(rows))
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_sheet_from_many_files(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "one.xlsx"), "wb") as f:
        f.write(_workbook({"ssbci": [(1, "pos_1")], "uf": [(2, "pos_2"), (3, "pos_3")]}))
    os.makedirs(os.path.join(scratch_dir, "sub"))
    with open(os.path.join(scratch_dir, "sub", "two.xlsx"), "wb") as f:
        f.write(_workbook({"uf": [(2, "pos_2")]}))
    schema = T.StructType([T.StructField("Index", T.IntegerType()), T.StructField("pos_add_ben", T.StringType())])
    got = Counter(map(tuple, scan_workbook_sheet(spark, scratch_dir, "uf", schema).collect()))
    assert got == Counter([(2, "pos_2"), (3, "pos_3"), (2, "pos_2")])


def test_latin1_round_trip_keeps_accents_and_padding(spark, scratch_dir):
    rows = [(" P1\t", "Marqué Ñandú"), ("P2", None), (None, "Só"), ("P3", 'say "hi", ok')]
    df = spark.createDataFrame(rows, "donovon_code string, new_bda_brand_names string")
    sink_csv(df, scratch_dir + "/m", encoding="ISO-8859-1")
    assert Counter(map(tuple, scan_csv_encoded(spark, scratch_dir + "/m").collect())) == Counter(rows)


def test_sequence_numbers_match_row_number(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.sha1(F.col("id").cast("string")).alias("k")
    ).unionByName(spark.createDataFrame([("0", None)], "g string, k string"))
    got = assign_sequence(df, ["k"], "id", group_by=["g"], partitions=7)
    want = df.withColumn("id", F.row_number().over(Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first())))
    assert Counter(map(tuple, got.select("g", "k", "id").collect())) == Counter(map(tuple, want.select("g", "k", "id").collect()))


def test_organization_keys_rerun_changes_nothing(spark, small_dir):
    first = E.organization_surrogate_keys(spark, small_dir)
    existing = first.select("OrganizationID", "OrganizationName")
    again = E.extend_keys(existing, first.select("OrganizationName"), "OrganizationID", "OrganizationName")
    assert Counter((r[0], r[1]) for r in again.collect()) == Counter((r[0], r[1]) for r in first.collect())
    assert not again.where("is_new").count()


def test_approximate_buys_within_tolerance(spark, sf_dir):
    approx = C.approx_buys_per_campaign(spark, sf_dir)
    exact = read_table(spark, sf_dir, "ad_delivery").where("campaign_id IS NOT NULL").groupBy("campaign_id").agg(
        F.count_distinct("buy").alias("exact")
    )
    joined = approx.join(exact, "campaign_id", "full").collect()
    assert all(r.approx_buys is not None and r.exact is not None for r in joined)
    for r in joined:
        if r.exact <= 1:
            assert r.approx_buys == r.exact
        else:
            assert abs(r.approx_buys - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("text,value", [("1,234", None), ("*", None), ("", None), (" 12 ", 12.0), ("-1.5e2", -150.0),
                                        (".5", 0.5), ("NaN", None), ("Infinity", None)])
def test_double_parsing(spark, text, value):
    from tablewright.operators.schema import parse_double

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_double(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text,value", [("1.0", None), ("Y", None), ("", None), ("2147483648", None), ("-7", -7)])
def test_int_parsing(spark, text, value):
    from tablewright.operators.schema import parse_int

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_int(F.col("t"))).first()[0] == value


def test_surrogate_keys_keep_existing_ids(spark):
    from tablewright.operators.schema import assign_surrogate_keys

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "name string")
    first = assign_surrogate_keys(df.where("name IS NULL OR name <> 'c'"), ["name"], "id")
    assert sorted(map(tuple, first.collect()), key=str) == sorted([(1, None), (2, "a"), (3, "b")], key=str)
    second = assign_surrogate_keys(df, ["name"], "id", existing=first)
    assert sorted(map(tuple, second.collect()), key=str) == sorted([(1, None), (2, "a"), (3, "b"), (4, "c")], key=str)


def test_query_parameters_are_bound_as_values(spark):
    from tablewright.sources.warehouse import scan_query

    sales = spark.createDataFrame([("north", 3), ("it's", 5), ("north", 9)], "area string, n int")
    query = "SELECT area, sum(n) AS n FROM {sales} WHERE area = :area AND n < :below GROUP BY area"
    assert scan_query(spark, query, {"area": "it's", "below": 9}, {"sales": sales}).collect() == [("it's", 5)]
    assert scan_query(spark, query, {"area": "north", "below": 9}, {"sales": sales}).collect() == [("north", 3)]


def test_stamping_leaves_undecodable_files_as_they_are(spark, scratch_dir):
    from tablewright.operators.corpus import stamp_corpus
    from tablewright.sources.corpus import scan_file_corpus, write_file_corpus

    files = {"a.py": b"x = 1\n", "latin.py": "caf\u00e9\n".encode("latin-1")}
    for name, data in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(data)
    stamped = stamp_corpus(scan_file_corpus(spark, scratch_dir), "Own notice.")
    assert {r.path: r.status for r in stamped.collect()} == {"a.py": "stamped", "latin.py": "error"}
    assert write_file_corpus(stamped, scratch_dir) == 1
    with open(f"{scratch_dir}/latin.py", "rb") as f:
        assert f.read() == files["latin.py"]
    with open(f"{scratch_dir}/a.py", "rb") as f:
        assert f.read() == b"# Own notice.\nx = 1\n"


def test_stream_reads_tables_kept_as_folders(spark, small_dir, scratch_dir):
    from tablewright.plans.streams import weekly_impressions_stream

    read_table(spark, small_dir, "ad_delivery").repartition(3).write.parquet(f"{scratch_dir}/ad_delivery.parquet")
    got = weekly_impressions_stream(spark, scratch_dir)
    want = weekly_impressions_stream(spark, small_dir)
    assert want.count() > 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_generic_quality_gate(spark):
    from tablewright.operators.quality import quality_gate

    empty = spark.createDataFrame([], "x int")
    two = spark.createDataFrame([(1,), (2,)], "x int")
    rows = {r.check: r for r in quality_gate({"a": (empty, "stop"), "b": (two, "hold"), "c": (two, "report")}).collect()}
    assert (rows["a"].passed, rows["b"].failures, rows["gate"].failures, rows["gate"].passed) == (True, 2, 1, False)
