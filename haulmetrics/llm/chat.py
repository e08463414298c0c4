"""Chats as training text: choose branches of reply trees and format each as one conversation.

Messages form trees by naming the message they reply to. Self-joins follow
those links in steps that double in length, so a tree of depth d takes about
log2(d) of them. The first pass adds up each branch's scores from its leaf to
the root; the best branches of each tree are chosen by mean score; only their
messages are then gathered and formatted.

The template marks every turn as ``<|role|>text<|end|>``. Inside roles and
texts a backslash keeps those marks from being read as such, and reading undoes
it, so any text survives. The loss mask covers the assistant's texts.

Null roles and texts count as empty. A reply to a message that is absent starts
a tree of its own. Reply links that form a loop are an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import stage

ASSISTANT = "assistant"
#: Doublings after which reply links must have ended; a chain of 2**40 replies is a loop.
MAX_DOUBLINGS = 40

FORMATTED = pa.schema([("conv_id", pa.int64()), ("branch", pa.string()), ("formatted", pa.string()),
                       ("loss_spans", pa.list_(pa.list_(pa.int64())))])


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The conversation's text, and the spans of it (start, end) that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role)}|>", escape(text)
        if role == ASSISTANT:
            spans.append([at + len(head), at + len(head) + len(body)])
        parts.append(f"{head}{body}<|end|>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    turns, at = [], 0
    while at < len(formatted):
        role_end = formatted.index("|>", at)
        text_end = formatted.index("<|end|>", role_end)
        turns.append((unescape(formatted[at + 2:role_end]), unescape(formatted[role_end + 2:text_end])))
        at = text_end + len("<|end|>\n")
    return turns


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations as messages: each turn replies to the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    name = lambda n: F.when(n > 0, F.concat_ws("/", "conv_id", n))
    return number.select("conv_id", name(F.col("n")).alias("message_id"), name(F.col("n") - 1).alias("parent_id"),
                         "role", "text", F.lit(0.0).alias("score"))


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The turns of each conversation's ``branches`` best branches.

    ``messages``: ``conv_id``, ``message_id``, ``parent_id``, ``role``,
    ``text`` and ``score``. Returned per turn: ``conv_id``, ``branch`` (its last
    message's id), ``from_end`` (0 for the last turn), ``role`` and ``text``.
    Branches rank by mean score, then by id.
    """
    messages = stage(messages, "chat-messages")
    reach = messages.select("conv_id", "message_id", F.col("parent_id").alias("up"), F.lit(1).alias("turns"),
                            F.coalesce("score", F.lit(0.0)).alias("total"))
    jumps = []
    while reach.where("up is not null").limit(1).count():
        if len(jumps) == MAX_DOUBLINGS:
            raise ValueError("reply links form a loop")
        jumps.append(reach.where("up is not null").select("message_id", "up"))
        further = reach.select(F.col("message_id").alias("up"), F.col("up").alias("next"),
                               F.col("turns").alias("more_turns"), F.col("total").alias("more"))
        longer = reach.where("up is not null").join(further, "up", "left").select(
            "conv_id", "message_id", F.col("next").alias("up"),
            (F.col("turns") + F.coalesce("more_turns", F.lit(0))).alias("turns"),
            (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        reach = stage(reach.where("up is null").unionByName(longer), "chat-reach")

    answered = messages.select(F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    rank = Window.partitionBy("conv_id").orderBy((F.col("total") / F.col("turns")).desc(), "message_id")
    path = (reach.join(answered, "message_id", "left_anti").withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= branches)
            .select(F.col("message_id").alias("branch"), "message_id", F.lit(0).alias("from_end")))
    for k, jump in enumerate(jumps):
        path = stage(path, "chat-paths")
        path = path.unionByName(path.join(jump, "message_id").select(
            "branch", F.col("up").alias("message_id"), (F.col("from_end") + 2 ** k).alias("from_end")))
    return path.join(messages, "message_id").select("conv_id", "branch", "from_end", "role", "text")


def format_branches(turns: DataFrame) -> DataFrame:
    """One row per branch: ``conv_id``, ``branch``, ``formatted`` text and ``loss_spans``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                formatted, spans = render([(t["role"], t["text"]) for t in row["turns"]])
                out.append({"conv_id": row["conv_id"], "branch": row["branch"], "formatted": formatted,
                            "loss_spans": spans})
            yield pa.RecordBatch.from_pylist(out, FORMATTED)

    empty = F.lit("")
    turn = F.struct((-F.col("from_end")).alias("place"), F.coalesce("role", empty).alias("role"),
                    F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(run, "conv_id long, branch string, formatted string, loss_spans array<array<long>>")


def read_formatted(formatted: DataFrame) -> DataFrame:
    """``formatted`` with the ``turns`` read back from it and the ``loss_text`` under its mask."""
    schema = pa.schema([*FORMATTED, ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("loss_text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row | {
                "turns": [{"role": role, "text": text} for role, text in parse(row["formatted"])],
                "loss_text": "".join(unescape(row["formatted"][a:b]) for a, b in row["loss_spans"]),
            } for row in batch.to_pylist()], schema)

    return formatted.mapInArrow(run, "conv_id long, branch string, formatted string, loss_spans array<array<long>>, "
                                     "turns array<struct<role string, text string>>, loss_text string")


def format_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what the result reads back as."""
    back = read_formatted(format_branches(best_branches(as_replies(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
