"""Chat formatting with shared beginnings: conversations merged into prefix trees.

Conversations that begin with the same turns share those turns' text.  Each
tree of conversations becomes one training sequence in which every distinct
turn stands once, depth first.  A turn's position ids continue from the turn
before it in its conversation, and it may attend only to the intervals of its
ancestors and to itself, so each conversation is read as if it stood alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfold.sources.store import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that a chat template or tokenizer may read as control: <|...|>, <s>, </s>, [INST], [/INST].
# Inside texts each gets a backslash after its first character, one more if it has some already.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"
LEAVES_AT_ONCE = 4096


@dataclass(frozen=True)
class ChatForest:
    """``nodes``: one row per distinct turn of a tree; ``members``: the node in which each conversation ends;
    ``paths``: the nodes from the first turn to each such end."""
    nodes: DataFrame
    members: DataFrame
    paths: DataFrame


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _prefix_names(segments: Column) -> Column:
    """A name for each beginning of the list, equal for equal beginnings."""
    @F.pandas_udf("array<string>")
    def names(lists: pd.Series) -> pd.Series:
        out = []
        for turns in lists:
            digest, path = hashlib.sha256(), []
            for turn in turns:
                digest.update(hashlib.sha256(turn.encode()).digest())
                path.append(digest.hexdigest()[:32])
            out.append(path)
        return pd.Series(out, dtype=object)

    return names(segments)


def build_forest(conversations: DataFrame, measure: Callable[[Column], Column] = F.length, learn_role: str = "assistant") -> ChatForest:
    """Format and merge ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows of a conversation are ordered by turn, then role and text; nulls come
    first and count as empty.  ``measure`` gives the length of a formatted turn
    in the units that positions count: characters, or tokens.

    ``nodes`` has ``tree``, ``node``, ``parent``, ``depth``, ``segment`` (the
    formatted turn), ``start`` and ``end`` in the tree's sequence, ``position``
    (position id of the first unit), ``attends`` (the ancestors' intervals, in
    order) and ``loss_from``, ``loss_to`` (the characters of the segment to learn
    from: the text of ``learn_role`` without its markers; null for other roles).
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    segment = F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))
    loss_from = F.when(F.col("role") == learn_role, F.length(role) + len(TURN + TEXT))
    turns = conversations.select("conv_id", F.struct("turn", "role", "text", segment.alias("segment"), loss_from.alias("loss_from")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = whole.withColumn("names", _prefix_names(F.col("turns.segment")))
    whole = cut_lineage(whole.select("conv_id", "names", F.transform("turns", lambda t: F.struct(t["segment"], t["loss_from"])).alias("turns")))
    members = whole.select("conv_id", F.element_at("names", -1).alias("node"))

    # Sorted by their names, conversations with a common beginning are neighbours: the order is depth first.
    ends = whole.select("names").distinct().sort("names").withColumn("leaf", F.monotonically_increasing_id())
    ends = cut_lineage(ends)
    steps = ends.select("leaf", F.element_at("names", 1).alias("tree"), F.element_at("names", -1).alias("last"), F.posexplode("names").alias("depth", "node"))
    owned = steps.groupBy("node").agg(F.min("leaf").alias("leaf"), F.first("tree").alias("tree"), F.first("depth").alias("depth"))
    texts = whole.select(F.explode(F.arrays_zip("names", "turns")).alias("x")).groupBy(F.col("x.names").alias("node")).agg(F.first("x.turns").alias("t"))
    sized = owned.join(texts.select("node", "t.segment", "t.loss_from"), "node").withColumn("length", measure(F.col("segment")).cast("long"))

    # Where a node starts: what earlier blocks of leaves hold, and what comes before it in its own block.
    sized = sized.withColumn("block", F.floor(F.col("leaf") / LEAVES_AT_ONCE))
    blocks = sized.groupBy("tree", "block").agg(F.sum("length").alias("held"))
    before = F.sum("held").over(Window.partitionBy("tree").orderBy("block")) - F.col("held")
    inside = F.sum("length").over(Window.partitionBy("tree", "block").orderBy("leaf", "depth"))
    placed = sized.join(blocks.select("tree", "block", before.alias("before")), ["tree", "block"]).withColumn("end", F.col("before") + inside)
    placed = cut_lineage(placed.select("tree", "node", "leaf", "depth", "segment", "loss_from", (F.col("end") - F.col("length")).alias("start"), "end"))

    paths = steps.select("leaf", "last", "depth", "node")
    spans = paths.join(placed.select("node", "start", "end"), "node").groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("depth", "start", "end", "node"))).alias("path"))
    above = F.slice("path", F.lit(1), F.col("depth"))
    nodes = placed.join(spans, "leaf").select(
        "tree", "node", F.try_element_at(above, F.lit(-1))["node"].alias("parent"), "depth", "segment", "start", "end",
        F.aggregate(above, F.lit(0).cast("long"), lambda total, a: total + a["end"] - a["start"]).alias("position"),
        F.transform(above, lambda a: F.struct(a["start"].alias("start"), a["end"].alias("end"))).alias("attends"),
        "loss_from", F.when(F.col("loss_from").isNotNull(), F.length("segment") - len(END)).alias("loss_to"))
    return ChatForest(nodes, members, paths.select(F.col("last").alias("member"), "depth", "node"))


def read_back(forest: ChatForest) -> DataFrame:
    """The conversations as a model sees them, read from the formatted trees.

    One row per conversation: ``n_turns``, ``turns_sha256`` (digest of role and
    text of each turn, each followed by a line end), ``loss_chars`` and
    ``loss_sha256`` (length and digest of all text to learn from) and
    ``formatted_chars``.
    """
    role = F.substring_index(F.substring(F.col("segment"), len(TURN) + 1, 2**31 - 1), TEXT, 1)
    text = F.substring_index(F.substring_index(F.col("segment"), TEXT, -1), END, 1)
    learned = F.when(F.col("loss_from").isNull(), "").otherwise(
        unescape(F.substring(F.col("segment"), F.col("loss_from") + 1, F.col("loss_to") - F.col("loss_from"))))
    turns = forest.nodes.select("node", F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n")).alias("plain"), learned.alias("learned"),
                                F.length("segment").alias("chars"))
    whole = forest.paths.join(turns, "node").groupBy("member").agg(F.sort_array(F.collect_list(F.struct("depth", "plain", "learned", "chars"))).alias("turns"))
    loss = F.array_join("turns.learned", "")
    told = whole.select(
        F.col("member").alias("node"), F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns.plain", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("turns.chars", F.lit(0).cast("long"), lambda total, n: total + n).alias("formatted_chars"))
    return forest.members.join(told, "node").drop("node")
