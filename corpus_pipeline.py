"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. Its result is written as Parquet and read again, so a stopped
run repeats no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm import line_duplicates, near_duplicates, packing, quality_rules
from tablewright.llm.storage import saved
from tablewright.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every rule of the prose policy."""
    return quality_rules.filter_documents(docs, quality_rules.PROSE_POLICY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that occur earlier in the corpus; ``n_chars`` follows the text."""
    cleaned = line_duplicates.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group that shares most five-word shingles: the one of the smallest id, NULL ids last.

    Ids may repeat or be NULL, so rows are told apart by a number written with them.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    texts = rows.select("row", F.col("doc.doc_id").alias("id"), F.col("doc.text").alias("text"))
    groups = near_duplicates.find_near_duplicates(texts, words=5, percent=80, id_col="row").select("row", "component_id")
    order = F.struct(F.col("id").isNull(), "id", "row")
    kept = groups.join(texts.select("row", "id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
