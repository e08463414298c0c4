"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or it has an optional system turn and then turns
of user and assistant in alternation, the assistant's being the last. Rows
without text and rows that repeat an earlier one must go; others may stay, take
another role or go, and turns without text may be put in anywhere.

Each row becomes one letter that holds all the search needs. Costs of the rest
of a conversation are computed from its end, one small vector per row, but only
every square root of its length a vector is kept. Walking forward, the vectors
between two kept ones are computed again, and of the edits that keep the cost
lowest the first in the alphabet is taken. So a conversation of n turns takes
memory for 2 * sqrt(n) vectors, and twice the time of one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmetrics.llm.common import WORD_SPACE, stage
from haulmetrics.llm.turns import conversation_ids, numbered

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
UNFINISHED_COST = 1
ENDINGS = ".!?"

#: What may follow each state: the state is the role of the last turn, "" at the start.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
STATES = tuple(NEXT_ROLE)
ROLE_NAMES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

#: Rows that are gathered before their conversation's rows are joined.
BLOCK = 4096

TURN = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _edits(row: str, state: str) -> list[tuple[str, int, str]]:
    """The edits that ``row`` allows in ``state``, in alphabetical order: edit, cost and the state after it.

    A row's letter is the initial of its role, in upper case if the text is
    unfinished, or "-" if the row must go.
    """
    found = [(DELETE, COSTS[DELETE], state)]
    role, due = row.lower(), NEXT_ROLE[state]
    if row != "-":
        extra = UNFINISHED_COST if row != role else 0
        if role == due or (role == "s" and state == ""):
            found.append((KEEP, COSTS[KEEP] + extra, role))
        found.append((REROLE, COSTS[REROLE] + extra, due))
    return found


def _with_inserts(costs: dict[str, int]) -> dict[str, int]:
    """``costs`` by state, where turns may be put in first."""
    while True:
        better = {s: min(costs[s], COSTS[INSERT] + costs[NEXT_ROLE[s]]) for s in STATES}
        if better == costs:
            return costs
        costs = better


FINISHED = _with_inserts({"": 0, "s": 1 << 60, "u": 1 << 60, "a": 0})
#: Edits by letter and state; letters other than these are roles that can't stay.
EDITS = {row: {state: _edits(row, state) for state in STATES} for row in "suaxSUAX-"}


def _before(row: str, after: dict[str, int]) -> dict[str, int]:
    """The least cost from each state with ``row`` still to come, given the costs after it."""
    return _with_inserts({s: min(cost + after[to] for _, cost, to in EDITS[row][s]) for s in STATES})


def cheapest_edits(rows: str) -> tuple[int, str]:
    """The least cost of repairing a conversation, given by its rows' letters, and the first of its cheapest edits."""
    size = isqrt(len(rows)) + 1
    costs, kept = FINISHED, {len(rows): FINISHED}
    for i in reversed(range(len(rows))):
        costs = _before(rows[i], costs)
        if i % size == 0:
            kept[i] = costs
    total, state, edits = costs[""], "", []
    for start in range(0, len(rows), size):
        end = min(start + size, len(rows))
        ahead = [kept[end]]
        for i in reversed(range(start, end)):
            ahead.append(_before(rows[i], ahead[-1]))
        for i in range(start, end):
            here = ahead.pop()
            while True:
                edit, state = _tight(here, state, [(e, c + ahead[-1][to], to) for e, c, to in EDITS[rows[i]][state]])
                edits.append(edit)
                if edit != INSERT:
                    break
    while FINISHED[state]:
        edit, state = _tight(FINISHED, state, [])
        edits.append(edit)
    return total, "".join(edits)


def _tight(here: dict[str, int], state: str, choices: list[tuple[str, int, str]]) -> tuple[str, str]:
    """The first edit that reaches the least cost from ``state``, and the state after it."""
    due = NEXT_ROLE[state]
    choices = sorted([*choices, (INSERT, COSTS[INSERT] + here[due], due)])
    return next((edit, to) for edit, cost, to in choices if cost == here[state])


def _filled(*columns: str) -> list[Column]:
    return [F.coalesce(c, F.lit("")).alias(c) for c in columns]


def _letters(rows: DataFrame) -> DataFrame:
    """Numbered ``rows`` with their ``fault`` and ``letter``."""
    rows = rows.select("conv_id", "n", "turn", *_filled("role", "text"))
    said = F.rtrim("text", F.lit(WORD_SPACE))
    same = [F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b")]
    rows = rows.select("conv_id", "n", "turn", F.substring("role", 1, 1).alias("initial"),
                       F.substring(said, -1, 1).alias("ending"), *same)
    first = rows.groupBy("conv_id", "a", "b").agg(F.min("n").alias("n")).select("conv_id", "n", F.lit(True).alias("new"))
    fault = (F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("ending").isin(*ENDINGS), "truncated"))
    role = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(role))
              .otherwise(role))
    return (rows.join(first, ["conv_id", "n"], "left").withColumn("fault", fault)
            .select("conv_id", "n", "turn", "fault", role.alias("role"), letter.alias("letter")))


def _joined(letter: str) -> Column:
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("n", letter))), lambda r: r[letter]), "").alias(letter)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(letters) for letters in batch["letter"].to_pylist()]
        illegal = [sum(a + b not in SOUND_PAIRS for a, b in zip(roles, roles[1:])) for roles in batch["role"].to_pylist()]
        columns = {"illegal": pa.array(illegal, pa.int64()), "cost": pa.array([cost for cost, _ in found], pa.int64()),
                   "audit": pa.array([edits for _, edits in found], pa.string())}
        kept = {c: batch[c] for c in ("conv_id", "gaps", "blank", "duplicate", "truncated")}
        yield pa.RecordBatch.from_pydict(kept | columns)


def find_repairs(rows: DataFrame) -> DataFrame:
    """Per conversation of numbered ``rows``: ``gaps``, counts of faults, ``illegal``, ``cost`` and ``audit``.

    ``audit`` has one letter per edit, in order: D(elete), I(nsert), K(eep) or
    R(ole changed). ``gaps`` are the turn numbers missing between the least and
    the largest; ``illegal`` are neighbours whose roles may not follow each other.
    """
    letters = stage(_letters(rows), "repair-letters")
    faults = ["blank", "duplicate", "truncated"]
    # blocks of rows are joined first, so that no task sorts the single rows of a long conversation
    blocks = letters.groupBy("conv_id", F.floor(F.col("n") / BLOCK).alias("block")).agg(
        _joined("letter"), _joined("role"), F.min("n").alias("n"),
        *[F.count(F.when(F.col("fault") == fault, 1)).alias(fault) for fault in faults])
    whole = blocks.groupBy("conv_id").agg(_joined("letter"), _joined("role"), *[F.sum(f).alias(f) for f in faults])
    turns = (letters.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id")
             .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")))
    return whole.join(turns, "conv_id", "left").na.fill(0, ["gaps"]).mapInArrow(
        _search, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def edited(rows: Iterator[tuple]) -> Iterator[tuple[int, str, str]]:
    """The turns that edits leave: ``conv_id``, role and text.

    ``rows`` are tuples of ``conv_id``, audit, role and text. The rows of a
    conversation follow one that has only its audit; theirs is None.
    """
    current, edits, at, due = None, "", 0, "u"
    for conv_id, audit, role, text in chain(rows, [(None, "", None, None)]):
        while edits[at:at + 1] == INSERT:
            yield current, ROLE_NAMES[due], ""
            at, due = at + 1, NEXT_ROLE[due]
        if audit is not None:
            current, edits, at, due = conv_id, audit, 0, "u"
            continue
        if edits[at] != DELETE:
            role = ROLE_NAMES[due] if edits[at] == REROLE else role
            yield conv_id, role, text
            due = NEXT_ROLE[role[:1]]
        at += 1


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``role`` and ``text``.

    A conversation's turns stand in order in one partition. They stream through
    its task batch by batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))))
        turns = edited(read)
        while some := list(islice(turns, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), TURN.types)], schema=TURN)

    leads = repairs.select("conv_id", F.lit(0).cast("long").alias("n"), "audit")
    return (rows.select("conv_id", "n", *_filled("role", "text")).unionByName(leads, allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", "n")
            .mapInArrow(run, "conv_id long, role string, text string"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of its lines ``role:text``, from turns as ``apply_repairs`` leaves them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))))
        for conv_id, lines in groupby(turns, key=lambda row: row[0]):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(lines):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"conv_id": [conv_id], "repaired_sha256": [digest.hexdigest()]})

    return turns.mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text of every conversation.

    ``turns`` are ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name more conversations, which have no turns. Null roles and texts count
    as empty, so such rows are blank or take another role. Turns go by number,
    null first, then by role and text. Rows without a ``conv_id`` are left out,
    and extra columns play no part.
    """
    rows = stage(numbered(turns), "repair-turns")
    repairs = stage(find_repairs(rows), "repairs")
    whole = (conversation_ids(turns, conversations).join(repairs, "conv_id", "left")
             .join(digests(apply_repairs(rows, repairs)), "conv_id", "left"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.na.fill(0, counts).na.fill("", ["audit"]).select(
        "conv_id", *counts, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
