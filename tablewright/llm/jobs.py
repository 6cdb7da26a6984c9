"""The corpus operators applied to whole tables with production settings.

Each job takes (spark, tables_dir), reads ``<table>.parquet`` in that folder
and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewright.llm import (
    bpe, conversations, exact_duplicates, language_model, license_scan, line_duplicates, near_duplicates, packing,
    page_text, phrases, quality_rules, url_filter, whitening,
)
from tablewright.sources.tables import table_path

URL_RULES = (
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements of every document, the rules it fails, and whether it stays."""
    ledger = quality_rules.build_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.PROSE_POLICY).alias("kept"),
        "n_lines", "n_capitals", "failed_bits",
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z; the newest id of each group stays."""
    return exact_duplicates.find_exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), capacity=1024, end_id=2)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, tables_dir, "documents")).withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("bigint"),
        "ids_sha256": F.sha2("token_ids", 256),
    })
    return bpe.decode_documents(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, over chains of such documents."""
    return near_duplicates.find_near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with lines that occur earlier in the corpus, alike or nearly so, and which lines those are."""
    lines = line_duplicates.find_duplicate_lines(_table(spark, tables_dir, "documents"))
    return line_duplicates.per_document(lines).select(
        F.col("doc.id").alias("doc_id"), F.size("dropped_lines").alias("n_dropped"), "dropped_lines"
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, as one training text."""
    return conversations.render_conversations(_table(spark, tables_dir, "conversations"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices inside documents, with the wording in which they differ from the standard one."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model learned from nine tenths of them."""
    return language_model.score_documents(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts and other surroundings."""
    return page_text.extract_pages(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight strongest principal components, each scaled to variance 1."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each web page, by the rule that fits its address or by its host's reputation.

    An address ends in the id of the document taken from the page, so the label
    of that document is the page's outcome: bad if toxic or of low quality.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    labels = _table(spark, tables_dir, "labels")
    taken = F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d+)(\.html)?/?$", 1).try_cast("bigint")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    outcomes = pages.select("url", taken.alias("doc_id")).join(labels.select("doc_id", bad.alias("bad")), "doc_id")
    return url_filter.filter_urls(pages, outcomes.select("url", "bad"), URL_RULES)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"), top=2000, least=10)
