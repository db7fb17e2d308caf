"""Conversations for training, read off trees of replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chatlens.session import store

# Each turn is written as TURN role TEXT text END. No escaped text contains "<|".
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Text that holds no control string: "\" becomes "\\" and "<|" becomes "<\|"."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, id, up) for every message on the path from each leaf to its root.

    ``messages`` has tree, id and parent; up is the distance to the leaf. First every
    message learns its ancestors 1, 2, 4, ... replies up, each from a self-join of the
    step before. Then the paths, started at the leaves, are extended by these jumps from
    the longest to the shortest, which meets every ancestor once. The number of joins
    grows with the logarithm of the longest path. A parent that is missing or null makes
    a message a root. Replies in a circle have no leaf, and so no path; nor has a null tree.
    """
    links = messages.select("tree", "id", "parent")
    known = links.select("tree", F.col("id").alias("parent"))
    jump = store(links.join(known, ["tree", "parent"]).select("tree", "id", F.col("parent").alias("to")), "jumps")
    size = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jumps = []
    while 1 << len(jumps) < size and not jump.isEmpty():
        jumps.append(jump)
        onward = jump.select("tree", F.col("id").alias("to"), F.col("to").alias("next"))
        jump = store(jump.join(onward, ["tree", "to"]).select("tree", "id", F.col("next").alias("to")), "jumps")
    leaves = links.join(links.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        here = F.struct("id", "up")
        there = F.struct(F.col("to").alias("id"), (F.col("up") + (1 << k)).alias("up"))
        steps = F.when(F.col("to").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = (paths.join(jumps[k], ["tree", "id"], "left")
                 .select("tree", "leaf", F.explode(steps).alias("at")).select("tree", "leaf", "at.*"))
    return paths


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every reply tree, each formatted as one conversation.

    ``messages`` has tree, id, parent, role, text and score; ids differ within a tree. A
    branch's score is the mean over its messages, null counting as 0; ties go to the
    smaller leaf. Null roles and texts are written as empty ones. Returns tree, leaf,
    branch_rank (from 1), branch_score, n_turns, formatted and loss_spans: the start and
    end, in code points of formatted, of each text that the assistant wrote.
    """
    content = messages.select(
        "tree", "id", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = root_to_leaf_paths(messages)
    scores = paths.join(content.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("branch_score"))
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf"))
    chosen = scores.withColumn("branch_rank", rank).where(F.col("branch_rank") <= best)

    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = (paths.join(chosen, ["tree", "leaf"]).join(content, ["tree", "id"])
             .withColumn("turn", F.concat(head, "body", F.lit(END))))
    until = F.sum(F.length("turn")).over(W.partitionBy("tree", "leaf").orderBy(F.desc("up")))
    end = until - len(END)
    span = F.when(F.col("role") == TRAINED_ROLE, F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "span")))
    return (turns.withColumn("span", span)
            .groupBy("tree", "leaf", "branch_rank", "branch_score").agg(ordered.alias("turns"))
            .select("tree", "leaf", "branch_rank", "branch_score", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), as they were given."""
    def fields(turn: Column) -> Column:
        parts = F.split(turn, r"<\|text\|>")
        return F.struct(unescape(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"),
                        unescape(parts[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != ""), fields)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and digest what their formatted text gives back.

    ``turns`` has conv_id, turn, role and text. A conversation is a tree without branches:
    every row replies to the one before it, by turn (null last), role and text. Rows
    without a conv_id are one conversation.
    """
    before = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    chain = store(turns.select("conv_id", "role", "text", F.row_number().over(before).alias("id")), "turns")
    # A struct equals itself even if the id in it is null.
    messages = chain.select(F.struct("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"),
                            "role", "text", F.lit(0.0).alias("score"))
    read = format_conversations(messages).withColumn("turns", read_turns(F.col("formatted")))
    written = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = unescape(F.array_join(F.transform("loss_spans", lambda s: F.substr(
        "formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int"))), ""))
    return read.withColumn("trained", trained).select(
        "tree.conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
