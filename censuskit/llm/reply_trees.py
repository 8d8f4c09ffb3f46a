"""Format reply trees as training conversations, with DataFrame functions only.

Messages point to the message they answer.  Self-joins that double their reach
each round enumerate the path from every leaf up to its root; the paths of a tree
are ranked by the mean score of their messages, and each chosen path becomes one
conversation.

A turn is written as ``<s>role``, a line end, the text and ``</s>``.  Inside roles
and texts ``\\``, ``<`` and ``[`` become ``\\s``, ``\\l`` and ``\\b``, so no control
string can appear there and the change can be undone.  ``loss_spans`` marks the
assistant's texts by their start (from 1) and length in code points.

Defined results: null texts and roles are empty; a message whose parent is
missing starts a tree of its own path; messages that answer each other in a circle
belong to no path; messages without a tree or node id have no place in a tree and are left out; equal scores are ranked by the leaf's id; of messages with the same id
all are kept.  Columns of the input other than those named are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censuskit.llm.shared import written

ASSISTANT = "assistant"
ESCAPES = [("\\", "\\s"), ("<", "\\l"), ("[", "\\b")]


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def chain_replies(df: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Turn plain conversations into trees without branches: every message answers the one before it."""
    place = F.row_number().over(Window.partitionBy(tree).orderBy(*order))
    return df.withColumn("node", place).withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1))


def paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``leaf``, ``node`` and ``up`` (steps from the leaf) for every message of every root-to-leaf path."""
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent")).distinct()
    jump = written(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("to")).distinct(), "replies")
    answered = jump.select("tree", F.col("to").alias("node"))
    found = nodes.select("tree", "node").distinct().join(answered, ["tree", "node"], "left_anti")
    found = found.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    reach, limit = 1, nodes.count()
    while not jump.isEmpty() and reach <= limit:
        further = found.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("to").alias("node"), (F.col("up") + reach).alias("up"))
        found = written(found.unionByName(further), "paths")
        second = jump.select("tree", F.col("node").alias("first"), F.col("to").alias("node"))
        jump = written(second.join(jump, ["tree", "node"]).select("tree", F.col("first").alias("node"), "to"), "replies")
        reach *= 2
    if reach > limit and not jump.isEmpty():  # these messages lead into a circle
        circular = jump.select("tree", F.col("node").alias("leaf")).distinct()
        found = found.join(circular, ["tree", "leaf"], "left_anti")
    return found


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree as conversations.

    ``messages`` has the columns tree, node, parent, role, text and score.
    Returns tree, leaf, ``formatted`` and ``loss_spans``.
    """
    walked = paths(messages).join(messages.select("tree", "node", "role", "text", "score"), ["tree", "node"])
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<s>"), F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("place"), F.length(head).alias("head"), F.length(text).alias("size"), (F.col("role") == ASSISTANT).alias("loss"), F.concat(head, text, F.lit("</s>")).alias("turn"))
    whole = walked.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg("score").alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")
    chosen = whole.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches)
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def mark(done: Column, turn: Column) -> Column:
        span = F.array(F.struct((done["next"] + turn["head"]).alias("start"), turn["size"].alias("length")))
        return F.struct(
            (done["next"] + turn["head"] + turn["size"] + len("</s>")).alias("next"),
            F.when(turn["loss"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return chosen.select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), F.aggregate("turns", start, mark)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    parts = F.split(formatted, "</s>", -1)
    body = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.substring(x, len("<s>") + 1, 2**31 - 1))
    return F.transform(
        body,
        lambda x: F.struct(
            unescape(F.replace(F.substring_index(x, "\n", 1), F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(F.substr(x, F.instr(x, F.lit("\n")) + 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")
