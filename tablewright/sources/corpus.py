"""Read and write a tree of text files as a (path, content) table.

Spark's file sources skip names starting with '.' or '_' (``.env``,
``__init__.py``) and empty files, which a source tree is full of. The
reader therefore lists and reads the tree itself with ``pyarrow.fs``
inside ``mapInArrow``: the driver lists only the root's own entries, tasks
list the top-level folders recursively, and the found paths are spread
over tasks again for reading. Neither paths below the top level nor
contents pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import qualified

CORPUS_SCHEMA = "path string, content string"


# Functions run on executors are built by factories and import what they
# use, so they ship whole and need nothing of this package on the workers.


def _read_batches(root_uri: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = []
            for rel in paths:
                with filesystem.open_input_stream(f"{base}/{rel}") as f:
                    data = f.read()
                try:
                    contents.append(data.decode("utf-8"))
                except UnicodeDecodeError:
                    contents.append(None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(contents, pa.string())], names=["path", "content"]
            )

    return read


def _list_batches(root_uri: str):
    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            found = []
            for entry, is_dir in zip(batch.column("entry").to_pylist(), batch.column("is_dir").to_pylist()):
                if not is_dir:
                    found.append(entry)
                    continue
                selector = fs.FileSelector(f"{base}/{entry}", recursive=True)
                for info in filesystem.get_file_info(selector):
                    if info.type == fs.FileType.File:
                        found.append(info.path[len(base) + 1:])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["path"])

    return list_entries


def _top_level(root_uri: str) -> list[tuple[str, bool]]:
    from pyarrow import fs

    filesystem, base = fs.FileSystem.from_uri(root_uri)
    base = base.rstrip("/")
    infos = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
    return [(i.path[len(base) + 1:], i.type == fs.FileType.Directory) for i in infos
            if i.type in (fs.FileType.File, fs.FileType.Directory)]


def scan_file_corpus(spark: SparkSession, root: str, read_tasks: int | None = None) -> DataFrame:
    """Every regular file under ``root``: path relative to root ('/'-separated) and UTF-8 text.

    Hidden names and empty files are included. A file that is not valid
    UTF-8 reads as NULL content.
    """
    root_uri = qualified(spark, root)
    entries = _top_level(root_uri)
    if not entries:
        return spark.createDataFrame([], CORPUS_SCHEMA)
    tasks = read_tasks or spark.sparkContext.defaultParallelism
    top = spark.createDataFrame(entries, "entry string, is_dir boolean")
    paths = top.repartition(min(len(entries), tasks)).mapInArrow(_list_batches(root_uri), "path string")
    return paths.repartition(tasks, "path").mapInArrow(_read_batches(root_uri), CORPUS_SCHEMA)


def _write_batches(root_uri: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow as pa
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root_uri)
        base = base.rstrip("/")
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for rel, text in zip(paths, contents):
                target = f"{base}/{rel}"
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                with filesystem.open_output_stream(target) as f:
                    f.write(text.encode("utf-8"))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return write


def write_file_corpus(files: DataFrame, root: str) -> int:
    """Write each (path, content) row as a UTF-8 file at ``root/path``; returns the count.

    Writes happen on the executors, each task writing its own rows. Of rows
    with a ``status``, as stamping returns them, only the stamped and updated
    ones are written. A row without content never is, so a file that could not be read
    as text keeps its bytes.
    """
    files = files.where("content IS NOT NULL")
    if "status" in files.columns:
        files = files.where("status IN ('stamped', 'updated')")
    spark = files.sparkSession
    root_uri = qualified(spark, root)
    written = files.select("path", "content").mapInArrow(_write_batches(root_uri), "path string")
    return written.count()
