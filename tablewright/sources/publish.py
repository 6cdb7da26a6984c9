"""Publish a table at most once per label, to one or more destinations.

Each destination holds one folder per label. A copy is written into a new
attempt folder beneath it; Spark's commit marker (``_SUCCESS``) makes the
attempt complete. Readers only see complete attempts, so a run stopped
half-way leaves nothing visible, and a rerun completes the missing copies
without deleting anything. The last destination is the guarded one: once it
holds a complete copy the label counts as published and further runs are
refused.

A published label can be revised. The new copies are written beside the old
ones, and one marker at the guarded destination names the copies that count from
then on. Readers of either destination follow that marker, so all of them change
over at once and none sees old and new rows together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import list_folders, make_folder, path_exists

SUCCESS_MARKER = "_SUCCESS"
ATTEMPT = "attempt-"
REVISION = "revised-"


@dataclass
class PublishOutcome:
    published: bool
    reason: str
    copies: list[str] = field(default_factory=list)


def label_folder(destination: str, label: str) -> str:
    return f"{destination.rstrip('/')}/{label}"


def completed_copy(spark: SparkSession, destination: str, label: str) -> str | None:
    """The first complete attempt for ``label`` under ``destination``, if any; revisions do not count."""
    base = label_folder(destination, label)
    for name in list_folders(spark, base):
        attempt = f"{base}/{name}"
        if name.startswith(ATTEMPT) and path_exists(spark, f"{attempt}/{SUCCESS_MARKER}"):
            return attempt
    return None


def _revisions(spark: SparkSession, destinations: Sequence[str], label: str) -> list[str]:
    """Names of the revisions that were switched to, the latest last."""
    return list_folders(spark, f"{label_folder(destinations[-1], label)}/current")


def current_copy(spark: SparkSession, destinations: Sequence[str], label: str, copy: int = -1) -> str | None:
    """The folder that holds ``label`` at one of the destinations (the guarded one by default), if any."""
    revisions = _revisions(spark, destinations, label)
    if revisions:
        return f"{label_folder(destinations[copy], label)}/{revisions[-1]}"
    return completed_copy(spark, destinations[copy], label)


def is_published(spark: SparkSession, destinations: Sequence[str], label: str) -> bool:
    """True when the guarded (last) destination holds a complete copy."""
    return current_copy(spark, destinations, label) is not None


def _write_copies(df: DataFrame, folders: Sequence[str], done: Sequence[str | None], fmt: str,
                  check: Callable[[str], None] | None) -> list[str]:
    """Write ``df`` to each folder, or take the copy already done there.

    Only the first copy is computed from ``df``; the others are read back from
    it, so all hold the same rows and the plan runs once. ``check`` gets the
    first copy's folder before the last copy is written.
    """
    spark = df.sparkSession
    copies: list[str] = []
    for place, (folder, ready) in enumerate(zip(folders, done)):
        if check and copies and place == len(folders) - 1:
            check(copies[0])
        if ready is None:
            source = df if not copies else spark.read.format(fmt).load(copies[0])
            source.write.mode("errorifexists").format(fmt).save(folder)
        copies.append(ready or folder)
    return copies


def publish_once(df: DataFrame, destinations: Sequence[str], label: str, fmt: str = "parquet",
                 before_guarded: Callable[[str], None] | None = None) -> PublishOutcome:
    """Write ``df`` under ``label`` to every destination, the guarded one last.

    All destinations are checked before anything is written. With several
    destinations, ``before_guarded`` is called with the folder of the first copy
    before the guarded one is written: what it does is done again if the run
    stops before the label counts as published.
    """
    spark = df.sparkSession
    if is_published(spark, destinations, label):
        return PublishOutcome(False, f"output for {label} already exists")
    existing = [completed_copy(spark, d, label) for d in destinations]
    folders = [f"{label_folder(d, label)}/{ATTEMPT}{uuid.uuid4().hex}" for d in destinations]
    return PublishOutcome(True, "published", _write_copies(df, folders, existing, fmt, before_guarded))


def publish_revision(df: DataFrame, destinations: Sequence[str], label: str, fmt: str = "parquet",
                     before_guarded: Callable[[str], None] | None = None) -> PublishOutcome:
    """Replace what is published under ``label``, at all destinations in one step.

    Until the new copies are complete, readers keep the old ones; a run stopped
    before that changes nothing. Of two revisions made at the same time one
    replaces the other, whole. Earlier copies are kept.
    """
    spark = df.sparkSession
    number = len(_revisions(spark, destinations, label)) + 1
    name = f"{REVISION}{number:08d}-{uuid.uuid4().hex}"
    folders = [f"{label_folder(d, label)}/{name}" for d in destinations]
    copies = _write_copies(df, folders, [None] * len(folders), fmt, before_guarded)
    make_folder(spark, f"{label_folder(destinations[-1], label)}/current/{name}")
    return PublishOutcome(True, "revised", copies)


def read_published(spark: SparkSession, destinations: Sequence[str], label: str, fmt: str = "parquet",
                   schema=None, copy: int = -1) -> DataFrame | None:
    """What is published under ``label`` at one destination (the guarded one by default), or None."""
    done = current_copy(spark, destinations, label, copy)
    if done is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(done)
