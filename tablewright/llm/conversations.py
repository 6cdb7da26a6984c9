"""Chat logs turned into training texts, without snapshots of longer conversations.

Chat services often log the whole conversation again after every turn. A
conversation that is the beginning of a longer one, or equal to one with a
smaller id, adds nothing and is dropped before rendering.

A conversation's turns are ordered by ``turn``, then role and text. The hash of a
prefix combines one hash per turn, each tagged with its place, so hashes of all
prefixes come from one running aggregate. A conversation is dropped when its
whole hash occurs among the proper prefixes of others: an anti-join on hashes,
which are made distinct first, however many conversations start alike.

Defined results: exact repeats of a turn row count once; NULL roles become
``unknown`` and NULL texts are empty; turns that share a number are all kept.
A turn with a NULL conversation id is a conversation of its own. An empty table gives an
empty result. Only the four named columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tablewright.llm.storage import saved

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_snapshots`` and ``text``.

    ``n_snapshots`` counts equal conversations, itself included. A text or
    role that spells out a turn marker gets a space inside it, so it cannot open a
    turn, and a role is kept on its one line.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    own = [F.when(F.col("conv_id").isNull(), F.xxhash64(F.lit(seed), "turn", "role", "text")).alias(f"own{seed}") for seed in (1, 2)]
    rows = rows.withColumn("conv", F.struct("conv_id", *own)).drop("conv_id")
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    upto = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.select(
        "conv", "place",
        *[F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(upto).alias(f"h{seed}") for seed in (1, 2)],
        F.lead("place").over(order).isNull().alias("last"),
    )
    prefixes = saved(hashed, "conversation-prefixes")
    key = ["place", "h1", "h2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_snapshots"))
    maximal = whole.join(prefixes.where("NOT last").select(*key).distinct(), key, "left_anti").select(
        "conv", F.col("place").alias("n_turns"), "n_snapshots"
    )
    role, body = (F.regexp_replace(part, r"<\|(im_start|im_end)\|>", "< |$1|>") for part in ("role", "text"))
    said = F.concat(F.lit(TURN_START), F.regexp_replace(role, r"[\r\n]+", " "), F.lit("\n"), body, F.lit(TURN_END))
    texts = placed.join(maximal, "conv").groupBy("conv", "n_turns", "n_snapshots").agg(
        F.sort_array(F.collect_list(F.struct("place", said.alias("said")))).alias("turns")
    )
    return texts.select("conv.conv_id", "n_turns", "n_snapshots", F.array_join("turns.said", "\n").alias("text"))
