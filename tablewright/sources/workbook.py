"""Read one named sheet from many spreadsheet workbooks (.xlsx) stored as files.

Workbooks are loaded as binary files and parsed on the executors inside
``mapInArrow`` with the standard library (an .xlsx file is a zip of XML
parts), one workbook per row, so thousands of workbooks are read in
parallel and only rows leave the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sheet_reader(sheet: str, names: list[str]):
    """A ``mapInArrow`` function turning workbook bytes into the sheet's rows as text.

    Everything it needs is defined inside, so it ships whole to executors.
    """

    def parse(batches):
        import io
        import re
        import zipfile
        from xml.etree import ElementTree

        import pyarrow as pa

        ns = {
            "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
            "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
            "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
        }
        cell_ref = re.compile(r"^([A-Z]+)(\d+)$")
        whole = re.compile(r"-?\d+\.0+")

        def column_index(letters: str) -> int:
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n - 1

        def text_of(node) -> str:
            return "".join(t.text or "" for t in node.iter(f"{{{ns['m']}}}t"))

        def rows_of(data: bytes):
            with zipfile.ZipFile(io.BytesIO(data)) as z:
                wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
                rid = None
                for s in wb.iter(f"{{{ns['m']}}}sheet"):
                    if s.get("name") == sheet:
                        rid = s.get(f"{{{ns['r']}}}id")
                if rid is None:
                    return []
                rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
                target = next(
                    r.get("Target") for r in rels.iter(f"{{{ns['rel']}}}Relationship") if r.get("Id") == rid
                ).lstrip("/")
                part = target if target.startswith("xl/") else f"xl/{target}"
                shared = []
                if "xl/sharedStrings.xml" in z.namelist():
                    sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
                    shared = [text_of(si) for si in sst.iter(f"{{{ns['m']}}}si")]
                ws = ElementTree.fromstring(z.read(part))
            rows = []
            for row in ws.iter(f"{{{ns['m']}}}row"):
                cells = {}
                for i, c in enumerate(row.iter(f"{{{ns['m']}}}c")):
                    ref = cell_ref.match(c.get("r") or "")
                    col = column_index(ref.group(1)) if ref else i
                    kind, v = c.get("t"), c.find("m:v", ns)
                    if kind == "inlineStr":
                        value = text_of(c)
                    elif kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    else:
                        value = v.text if v is not None else None
                        # Whole numbers are stored as e.g. "3.0".
                        if value is not None and whole.fullmatch(value):
                            value = value.split(".")[0]
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i) for i in range(width)])
            return rows

        for batch in batches:
            out = {n: [] for n in names}
            for data in batch.column("content").to_pylist():
                rows = rows_of(data)
                if not rows:
                    continue
                pos = {(h or "").strip(): i for i, h in enumerate(rows[0])}
                for r in rows[1:]:
                    if not any(x not in (None, "") for x in r):
                        continue
                    for n in names:
                        i = pos.get(n)
                        out[n].append(r[i] if i is not None and i < len(r) else None)
            yield pa.RecordBatch.from_arrays([pa.array(out[n], pa.string()) for n in names], names=names)

    return parse


def scan_workbook_sheet(spark: SparkSession, path: str, sheet: str, schema: T.StructType,
                        recursive: bool = True) -> DataFrame:
    """Rows of the sheet named ``sheet`` from every workbook under ``path``.

    The first row of each sheet is its header; columns are matched to
    ``schema`` by name and cast to its types. Workbooks without the sheet
    contribute nothing.
    """
    names = schema.fieldNames()
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("content")
    )
    parsed = files.mapInArrow(sheet_reader(sheet, names), text_schema)
    return parsed.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
