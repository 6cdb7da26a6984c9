"""Quality rules as a ledger of failure bits.

``build_ledger`` measures every document once and stores, beside the
measurements, one bit for each rule the document fails. Which rules count is
a matter of policy: a policy is a versioned set of rules, so applying one, or
asking what a rule contributes, is bit arithmetic over the small ledger and
never reads the texts again.

Defined results: a NULL text counts as empty; a document without words fails
``few_words`` and no rule that divides by its words. Repeated rows get a
ledger row each. An empty table gives an empty ledger. Only the id and text
columns are read, so other columns of the input may have any name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tablewright.llm.text import WORD, split_words, window_hashes

WINDOW_WORDS = 8

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
)

# Each rule tells from the measurements whether a document fails it. A rule's
# place in this list is its bit, so new rules go at the end.
RULES: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("few_words", lambda: F.col("n_words") < 20),
    ("repeated_windows", lambda: 100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
    ("many_symbols", lambda: 10 * F.col("n_symbols") > F.col("n_words")),
    ("repeated_lines", lambda: 2 * F.col("n_dup_lines") > F.col("n_lines")),
    ("mostly_capitals", lambda: 2 * F.col("n_capitals") > F.col("word_chars")),
    ("short_words", lambda: F.col("word_chars") < 2 * F.col("n_words")),
    ("long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
)
BITS = {name: 1 << place for place, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A named version of the rules a document has to pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[rule] for rule in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_windows"))
PROSE_POLICY = Policy("prose-1", tuple(BITS))


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words covered by windows found twice or more.

    ``windows`` holds one hash per window in text order. Sorting (hash, place)
    pairs puts equal windows side by side; each place found that way covers a
    whole window, or as much as lies before the next one. Texts without a
    repeated window, nearly all, skip this.
    """
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = F.zip_with(
        "placed", F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    )
    covered = F.zip_with(
        "places", F.slice("places", 2, F.size("places")),
        lambda here, after: F.least(F.coalesce(after - here, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
    )
    return (
        df.withColumn("placed", F.when(repeats, placed))
        .withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda pair: pair.isNotNull())))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, words: total + words), F.lit(0)))
    )


def build_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, measurements (BIGINT) and ``failed_bits``."""
    text = F.col("text")
    words = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumns({
        "words": split_words(text),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
    })
    counted = words.select(
        "id",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    windows = counted.withColumn("windows", window_hashes("hashes", WINDOW_WORDS))
    measured = _with_repeat_words(windows).select("id", *[F.col(m).cast("bigint").alias(m) for m in MEASURES])
    failed = F.lit(0).cast("bigint")
    for name, fails in RULES:
        failed = failed.bitwiseOR(F.when(fails(), BITS[name]).otherwise(0).cast("bigint"))
    return measured.withColumn("failed_bits", failed).withColumnRenamed("id", id_col)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(policy.mask)) == 0


def rule_ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy contributes, as one row per rule.

    ``n_failed`` documents fail the rule; ``n_rescued`` of them fail no other
    rule of the policy, so dropping the rule would keep them. Documents are
    first counted by their failure bits, of which there are few combinations.
    """
    combinations = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(BITS[r]).cast("bigint").alias("bit")) for r in policy.rules])
    return (
        combinations.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_rescued"),
        )
        .withColumn("policy", F.lit(policy.version))
    )


def filter_documents(docs: DataFrame, policy: Policy = PROSE_POLICY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, all columns unchanged.

    Rows with a NULL id are judged like any other: the text decides, and no
    join by id is needed, since the ledger of a row is made from that row.
    """
    tagged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    ledger = build_ledger(tagged.select("row", F.col("row")[text_col].alias("body")), "row", "body")
    # A plain filter would be pushed below the measurements and repeat them for every rule.
    return ledger.select(F.inline(F.when(passes(policy), F.array("row"))))
