"""Byte-level BPE: texts to token ids by a rank file, and back.

A text is cut into pre-tokens by a split pattern, and each pre-token is merged
by itself. Pending merges wait in a queue with one bucket of positions per
merge rank. A bitmap in two levels marks the ranks that have positions, so the
lowest rank is found by two find-first-set steps, without a heap over all
pairs; entries whose tokens have changed since are skipped when they come up.
A pre-token of n bytes takes about n log n steps, which also bears runs of
letters as long as a whole document.

Null texts count as empty and have no tokens. Extra columns are dropped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import Remembered, small_batches, table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Pre-tokens whose ids a Python worker remembers, in each of two generations.
REMEMBERED = 250_000
LEAF_BITS = 8
LEAF_MASK = (1 << LEAF_BITS) - 1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one pre-token: always the lowest rank first, from the left."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends = list(range(1, size + 1))  # where the token that starts at i ends; 0 where none starts
    before = list(range(-1, size - 1))  # where the token to the left of i starts
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0

    rank_of = ranks.get
    waiting = range(size - 1)
    while True:
        for i in waiting:
            j = ends[i]
            if j < size and (rank := rank_of(piece[i:ends[j]])) is not None:
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    leaf = rank >> LEAF_BITS
                    leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & LEAF_MASK)
                    top |= 1 << leaf
        if not top:
            break
        leaf = (top & -top).bit_length() - 1
        bits = leaves[leaf]
        rank = (leaf << LEAF_BITS) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaves[leaf] = bits & bits - 1
            if not leaves[leaf]:
                top &= top - 1
        waiting = ()
        j = ends[i]
        if 0 < j < size and rank_of(piece[i:ends[j]]) == rank:
            end = ends[i] = ends[j]
            ends[j] = 0
            if end < size:
                before[end] = i
            waiting = (i,) if before[i] < 0 else (before[i], i)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return ids


class Codec:
    """Encodes and decodes by one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.ids = Remembered(self._merged, REMEMBERED)

    def _merged(self, piece: str) -> bytes:
        return b"".join([rank.to_bytes(4, "little") for rank in merge(piece.encode(), self.ranks)])

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, self.split(text or "")))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(path)


def rank_file(name: str = RANK_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    ``path`` names a rank file that every executor has.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for rows in small_batches(batches):
            ids = [codec.encode(text) for text in rows["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], pa.int64()), pa.array(ids, pa.binary())],
                                             ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``, the UTF-8 bytes that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for batch in batches:
            texts = pa.array([codec.decode(ids) for ids in batch["ids"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def run_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    path = rank_file()
    decoded = decode(encode(table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
