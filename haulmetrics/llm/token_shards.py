"""Token ids as binary shards in training order.

Documents are encoded and joined to sequences of one fixed length. A keyed
permutation then gives every sequence its slot in the training order: a Feistel
network permutes the numbers below the next power of four, and numbers that
fall outside the sequences are permuted again until they fall inside
(cycle-walking). That needs no table of random numbers and no sort of the whole
corpus, and the same key gives the same order.

Each range of slots goes to one task, which writes it as one shard. Each
sequence takes the same number of bytes, so the reader of any slot knows its
shard and offset by a division, reads sequentially from there, and resumes
after a stop by the number of the last slot.

Null texts count as empty and give their closing token only. Extra columns are
dropped.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.bpe import SPLIT_PATTERN, rank_file
from haulmetrics.llm.common import small_batches, stage, table
from haulmetrics.session import table_path

SEQUENCE_TOKENS = 2048
#: Ids fit in two bytes; this one closes documents and fills up the last sequence of a task.
TOKEN_TYPE = "<u2"
CLOSING_ID = 50256
SHARD_SEQUENCES = 8192
ROUNDS = 4


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def slots(numbers: np.ndarray, total: int, key: str) -> np.ndarray:
    """A permutation of ``0 .. total - 1``: the slot of each of ``numbers``."""
    half = np.uint64(max(1, ((total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [np.uint64(xxhash.xxh3_64_intdigest(f"{key} {i}")) for i in range(ROUNDS)]

    def permuted(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << half | right

    out = permuted(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(out >= np.uint64(total))):
        out[outside] = permuted(out[outside])
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents joined to sequences: ``part``, ``n`` in it, ``doc_ids`` that it holds, and ``tokens``.

    ``part`` is the task that made it. Only its last sequence is filled up.
    ``path`` names a rank file that every executor has.
    """
    schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("tokens", pa.binary())])
    closing = np.array([CLOSING_ID], TOKEN_TYPE).tobytes()
    size = len(closing) * length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = _encoding(path).encode_ordinary
        part, n, held, rest = TaskContext.get().partitionId(), 0, [], b""
        for rows in small_batches(batches):
            out = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                rest += np.array(encode(text or ""), TOKEN_TYPE).tobytes() + closing
                held.append(doc_id)
                whole = len(rest) // size
                for at in range(0, whole * size, size):
                    out.append({"part": part, "n": n, "doc_ids": held, "tokens": rest[at:at + size]})
                    n, held = n + 1, [doc_id]
                rest = rest[whole * size:]
                held = held if rest else []
            yield pa.RecordBatch.from_pylist(out, schema)
        if rest:
            yield pa.RecordBatch.from_pylist([{
                "part": part, "n": n, "doc_ids": held, "tokens": rest + closing * ((size - len(rest)) // len(closing))}], schema)

    return docs.select("doc_id", "text").mapInArrow(run, "part int, n long, doc_ids array<long>, tokens binary")


def in_training_order(sequences: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``slot``, ``doc_ids`` and ``packed``, the compressed tokens, of each sequence, ready to be moved.

    Sequences are numbered by the sizes of the parts before theirs. Their number
    is returned too.
    """
    sizes = sorted(sequences.groupBy("part").count().collect())  # one row per task that made sequences
    starts, total = {}, 0
    for part, count in sizes:
        starts[part] = total
        total += count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            first = np.array([starts[p] for p in batch["part"].to_pylist()], np.int64)
            slot = slots(first + batch["n"].to_numpy(), total, key)
            packed = pa.array([compress(tokens) for tokens in batch["tokens"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slot), batch["doc_ids"], packed], ["slot", "doc_ids", "packed"])

    return sequences.mapInArrow(run, "slot long, doc_ids array<long>, packed binary"), total


def write_shards(ordered: DataFrame, total: int, folder: str, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write one file per ``per_shard`` slots; return ``slot``, ``file``, ``offset`` and ``doc_ids``, staged.

    Files get fresh names, and the table returned names those of successful
    attempts only, so a repeated task leaves no doubt about what to read.
    """
    schema = pa.schema([("slot", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        decompress = zstandard.ZstdDecompressor().decompress
        shard, out, name, offset = None, None, "", 0
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if row["slot"] // per_shard != shard:
                    if out is not None:
                        out.close()
                    shard, offset = row["slot"] // per_shard, 0
                    name = f"{shard:08d}-{uuid.uuid4().hex}.bin"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                tokens = decompress(row["packed"])
                out.write(tokens)
                places.append({"slot": row["slot"], "file": name, "offset": offset, "doc_ids": row["doc_ids"]})
                offset += len(tokens)
            yield pa.RecordBatch.from_pylist(places, schema)
        if out is not None:
            out.close()

    shard = F.floor(F.col("slot") / per_shard)
    tasks = -(-total // per_shard) or 1
    sorted_shards = ordered.repartitionById(tasks, shard.cast("int")).sortWithinPartitions("slot")
    return stage(sorted_shards.mapInArrow(run, "slot long, file string, offset long, doc_ids array<long>"), "shard-index")


def read_slots(index: DataFrame, folder: str, first: int, count: int, length: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first`` on, one after the other, as a trainer reads them."""
    store, root = fs.FileSystem.from_uri(folder)
    size = np.dtype(TOKEN_TYPE).itemsize * length
    spans = (index.where(F.col("slot").between(first, first + count - 1)).groupBy("file")
             .agg(F.min("slot").alias("slot"), F.min("offset"), F.count("*")).orderBy("slot"))
    for name, _, offset, n in spans.collect():  # one row per shard file
        with store.open_input_file(f"{root}/{name}") as file:
            file.seek(offset)
            for _ in range(n):
                yield np.frombuffer(file.read(size), TOKEN_TYPE)


def run_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and write them as shards in training order; return where each sequence lies."""
    folder = f"{table_path(spark, 'llm/token-shards')}/{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    sequences = stage(token_sequences(table(spark, data_dir, "documents"), rank_file()), "token-sequences")
    return write_shards(*in_training_order(sequences, "epoch 1"), folder)
