"""Conversations from reply trees, formatted as training text with a loss mask.

Messages point to the message they answer. Self-joins that double the distance they look back find
every message's root and the total score of its branch; the best branch of each tree is then walked
back the same way and written as one conversation. Control strings inside texts are escaped so that the
text can be read back exactly.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, and the (start, end) of each stretch that counts towards the loss."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == learnt:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``format_turns`` wrote."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((_unescape_role(role), unescape(text.removesuffix(END))))
    return turns


def as_tree(turns: DataFrame) -> DataFrame:
    """Reply-tree messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Each row answers the one before it by turn, null turns first; rows that repeat a turn follow each other by
    role and then text. Null texts and roles count as empty. Rows without a ``conv_id`` are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("tree_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("tree_id").orderBy("turn", "role", "text")
    return rows.withColumn("message_id", F.row_number().over(order).cast("long")).select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(1.0).alias("score"))


def best_branches(messages: DataFrame) -> DataFrame:
    """Messages of the best root-to-leaf path of every tree, with their ``position`` from 0.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` (null for roots), ``role``, ``text`` and
    ``score``. Branches rank by their messages' total score (null: 0), ties by the smaller leaf id.
    Messages that lead to no root, because a parent is missing or answers run in a circle, are on no
    path. Rows without a tree or message id are left out; of rows that repeat a message id, the smallest
    counts. The number of joins grows with the logarithm of the longest path.
    """
    shared_dir(messages.sparkSession)
    rows = (messages.where("tree_id IS NOT NULL AND message_id IS NOT NULL").groupBy("tree_id", "message_id")
            .agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m")).select("tree_id", "message_id", "m.*"))
    links = rows.select("tree_id", F.col("message_id").alias("id"), F.col("parent_id").alias("up"),
                        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("depth")).checkpoint()
    nodes, steps = links.count(), [links]
    while steps[-1].where("up IS NOT NULL").limit(1).count() and 2 ** (len(steps) - 1) <= nodes:
        last = steps[-1]
        above = last.select(F.col("tree_id").alias("t"), F.col("id").alias("i"), F.col("up").alias("next"),
                            F.col("total").alias("more"), F.col("depth").alias("further"))
        open_ = last.where("up IS NOT NULL").join(above, (F.col("tree_id") == F.col("t")) & (F.col("up") == F.col("i")), "left")
        moved = open_.select("tree_id", "id", F.when(F.col("i").isNull(), F.col("up")).otherwise(F.col("next")).alias("up"),
                             (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                             (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"))
        steps.append(moved.unionByName(last.where("up IS NULL")).checkpoint())
    rooted = steps[-1].where("up IS NULL")
    leaves = rooted.join(links.select("tree_id", F.col("up").alias("id")).where("id IS NOT NULL"), ["tree_id", "id"], "left_anti")
    path = leaves.groupBy("tree_id").agg(F.max_by("id", F.struct("total", -F.col("id"))).alias("id"))
    for step in reversed(steps[:-1]):  # from the leaf, jumps of each length reach every message above it
        jumps = step.select("tree_id", "id", "up").where("up IS NOT NULL")
        path = path.unionByName(path.join(jumps, ["tree_id", "id"]).select("tree_id", F.col("up").alias("id"))).distinct().checkpoint()
    chosen = path.join(rooted.select("tree_id", "id", "depth"), ["tree_id", "id"]).withColumnRenamed("id", "message_id")
    return rows.join(chosen, ["tree_id", "message_id"]).select(
        "tree_id", (F.col("depth") - 1).alias("position"), "message_id", "role", "text")


def format_conversations(messages: DataFrame, learnt: str = "assistant") -> DataFrame:
    """The best branch of each reply tree as one conversation.

    Returns ``tree_id``, ``formatted`` and ``loss_mask``, the code point ranges of the texts by ``learnt``.
    An empty table gives no rows. Input as for ``best_branches``.
    """
    turns = best_branches(messages).groupBy("tree_id").agg(F.array_sort(F.collect_list(F.struct(
        "position", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def written(frames):
        for frame in frames:
            done = [format_turns([(t["role"], t["text"]) for t in turns], learnt) for turns in frame.turns]
            yield pd.DataFrame({"tree_id": frame.tree_id, "formatted": [text for text, _ in done],
                                "loss_mask": [[{"start": a, "end": b} for a, b in mask] for _, mask in done]})

    return turns.mapInPandas(written, "tree_id long, formatted string, loss_mask array<struct<start:long,end:long>>")
