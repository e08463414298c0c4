"""Pack tokenised documents into sequences with as little room left as possible.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt to
blocks of some thousands, and each block is packed by a grouping genetic
algorithm whose genes are whole sequences: a child takes over well-filled
sequences from one parent, keeps the other parent's sequences that share no
piece with them, and places the displaced pieces by best fit. Several islands
search each block apart, each in its own task; between epochs every island's
best packing moves on to the next island. The best packing of all islands wins.

The number of blocks follows the number of tokens, so no task ever holds more
than one block. A search ends early once a packing needs no more sequences than
the tokens fill. What the emptiest sequence of each block holds is packed once
more, across blocks.

The search needs lengths only. Token ids wait in the shared work folder and are
moved once, to the task that joins the sequences of their block. An id takes two
bytes, so a tokenizer may have 65,536 of them.

Null texts count as empty; like every document they end with the closing token.
"""

from __future__ import annotations

import os
import random
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulmetrics.llm.common import Remembered, small_batches, stage, table

CAPACITY = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
CLOSING_ID = 1

#: Tokens in a block, 16 MB of ids, and how many pieces it may have at most on average.
BLOCK_TOKENS = 8_000_000
BLOCK_PIECES = 16_000
ISLANDS = 3
EPOCHS = 2
POPULATION = 6
CHILDREN = 30

ID_TYPE, ID_BYTES = "<u2", 2
#: Words whose ids a Python worker remembers, in each of two generations, and their length at most.
REMEMBERED = 600_000
REMEMBERED_LETTERS = 40
#: Bytes of ids that a worker passes on at a time.
SENT_BYTES = 4_000_000
#: For each byte, whether it is one of A-Z and a-z, and whether it is another ASCII character.
PLAIN_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])
PLAIN_OTHER = ~PLAIN_LETTER & (np.arange(256) < 128)
#: Latin letters stand below this character. None of them combines with a letter next to it.
LATIN_END = 0x250

PLACEMENT = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                       ("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

Packing = list[list[int]]


class WordIds:
    """Ids of texts by a tokenizer that never joins words, so that each different word is encoded once.

    Texts are cut before blanks, and where another ASCII character follows a
    plain letter, as the tokenizer parts these too. The steps of the tokenizer
    are called one by one. Words of Latin letters alone need only the last: the
    first two give for them what they give for each letter.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        parts = {letter: self._parts(letter) for letter in map(chr, range(LATIN_END)) if letter.isalpha()}
        # İ becomes a letter and a mark, which are parted
        self.letters = frozenset(letter for letter, found in parts.items() if len(found) == 1)
        self.forms = {ord(letter): parts[letter][0] for letter in self.letters}
        self.known = Remembered(self._ids, REMEMBERED)

    def _parts(self, word: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _ids(self, word: str) -> bytes:
        word = word.lstrip(" ")
        parts = [word.translate(self.forms)] if self.letters.issuperset(word) else self._parts(word)
        ids = [token.id for part in parts for token in self.tokenize(part)]
        return struct.pack(f"<{len(ids)}H", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        encoded = [b" " + (text or "").encode() for text in texts]  # each text begins with a cut
        data = np.frombuffer(b"".join(encoded).replace(b"\n", b" "), np.uint8)
        cut = data == ord(" ")
        cut[1:] |= PLAIN_LETTER[data[:-1]] & PLAIN_OTHER[data[1:]]
        cuts = np.append(np.flatnonzero(cut), len(data))
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array([self.known[word] if len(word) <= REMEMBERED_LETTERS else self._ids(word) for word in different],
                       pa.large_binary()).take(words.indices)
        _, ends, joined = ids.buffers()
        first_words = np.searchsorted(cuts, np.cumsum([0, *map(len, encoded)]))
        bounds = np.frombuffer(ends, np.int64)[first_words].tolist()
        return [joined[start:end].to_pybytes() for start, end in pairwise(bounds)]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The documents' token ids in pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``path`` names a tokenizer file that every executor has and that treats
    words between blanks apart, and letters and the signs after them. ``ids`` are
    little-endian unsigned 16-bit integers; each document ends with the closing
    token.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])
    closing = CLOSING_ID.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(path)
        for rows in small_batches(batches):
            out, size = [], 0
            for doc_id, ids in zip(rows["doc_id"], words.encode(rows["text"])):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), ID_BYTES * capacity)):
                    part = ids[at:at + ID_BYTES * capacity]
                    out.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, part))
                size += len(ids)
                if size > SENT_BYTES:
                    yield sent(out)
                    out, size = [], 0
            yield sent(out)

    def sent(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(packing: Packing, room: list[int], pieces: list[int], lengths: list[int], capacity: int) -> Packing:
    """Put ``pieces`` into ``packing``, each where the least room is left; ``room`` is what each sequence has left."""
    spaces = sorted((free, k) for k, free in enumerate(room) if free)
    for piece in pieces:
        at = bisect_left(spaces, (lengths[piece], -1))
        if at < len(spaces):
            free, k = spaces.pop(at)
            packing[k].append(piece)
        else:
            free, k = capacity, len(packing)
            packing.append([piece])
        if free > lengths[piece]:
            insort(spaces, (free - lengths[piece], k))
    return packing


def evolve(lengths: list[int], guests: list[Packing], capacity: int, seed: int) -> Packing:
    """The best packing that one island finds, starting from ``guests`` and shuffled best-fit packings."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    fill = lambda group: sum(map(lengths.__getitem__, group))
    # fewer sequences first; then the more uneven filling, which leaves room that larger pieces can use
    cost = lambda packing: (len(packing), -sum(fill(group) ** 2 for group in packing))

    def fresh(noise: float) -> Packing:
        order = sorted(range(len(lengths)), key=lambda i: -lengths[i] * (1 + noise * rng.random()))
        return best_fit([], [], order, lengths, capacity)

    def child(giver: Packing, keeper: Packing) -> Packing:
        full = sorted(giver, key=fill, reverse=True)[:len(giver) * 3 // 4]
        taken = rng.sample(full, len(full) // 2)
        held = set().union(*taken)
        kept = [group for group in keeper if held.isdisjoint(group)]
        kept.sort(key=fill, reverse=True)
        kept = kept[:len(kept) - len(kept) // 20]  # the emptiest are broken up too
        packing = [list(group) for group in taken + kept]
        held.update(*kept)
        displaced = sorted((i for i in range(len(lengths)) if i not in held), key=lengths.__getitem__, reverse=True)
        return best_fit(packing, [capacity - fill(group) for group in packing], displaced, lengths, capacity)

    ranked = sorted(((cost(p), p) for p in guests or [fresh(0)]), key=lambda x: x[0])
    if ranked[0][0][0] > least:
        ranked = sorted(ranked + [(cost(p), p) for p in (fresh(0.2) for _ in range(POPULATION - len(ranked)))],
                        key=lambda x: x[0])
    for _ in range(CHILDREN):
        if ranked[0][0][0] <= least:
            break
        giver, keeper = rng.sample(ranked, 2)
        packing = child(giver[1], keeper[1])
        ranked = sorted([*ranked, (cost(packing), packing)], key=lambda x: x[0])[:POPULATION]
    return ranked[0][1]


def _search(capacity: int):
    """One epoch of the islands: rows of ``lengths`` and ``guests`` to rows with each piece's ``place``."""
    schema = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("lengths", pa.list_(pa.int64())),
                        ("sequences", pa.int32()), ("place", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packings = []
                for place in row["guests"]:
                    packings.append([[] for _ in range(max(place) + 1)])
                    for piece, sequence in enumerate(place):
                        packings[-1][sequence].append(piece)
                packing = evolve(row["lengths"], packings, capacity, row["block"] * ISLANDS + row["island"])
                place = [0] * len(row["lengths"])
                for sequence, pieces in enumerate(packing):
                    for piece in pieces:
                        place[piece] = sequence
                yield pa.RecordBatch.from_pylist([{k: row[k] for k in ("block", "island", "lengths")} | {
                    "sequences": len(packing), "place": place}], schema)

    return run


def count_blocks(pieces: DataFrame) -> int:
    """How many blocks keep to the size of a block, in tokens and in pieces."""
    tokens, n = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    return max(-(-tokens // BLOCK_TOKENS), -(-n // BLOCK_PIECES), 1)


def pack(pieces: DataFrame, capacity: int = CAPACITY, block: Column | None = None) -> DataFrame:
    """``pieces`` (any rows with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Offsets in a sequence start at 0 and leave no gap. ``block`` is the number
    of each piece's block, where the caller deals them out; it stands in the
    upper half of ``sequence_id``.
    """
    columns = [F.col(c) for c in pieces.columns]
    piece = F.struct(F.col("length").cast("long").alias("n"), F.struct(*columns).alias("row"))
    if block is None:
        block = F.pmod(F.xxhash64(piece), F.lit(count_blocks(pieces)))
    rows = stage(pieces.select(block.cast("long").alias("block"), piece.alias("piece")).groupBy("block")
                 .agg(F.sort_array(F.collect_list("piece")).alias("pieces")), "packing-blocks")
    blocks = rows.count() or 1
    islands = rows.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.col("pieces.n").alias("lengths"), F.array().cast("array<array<int>>").alias("guests"))
    for _ in range(EPOCHS):
        found = stage(islands.repartition(blocks, "block", "island").mapInArrow(
            _search(capacity), "block long, island int, lengths array<long>, sequences int, place array<int>"), "packings")
        guests = found.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("place").alias("guest"))
        islands = found.join(guests, ["block", "island"]).select(
            "block", "island", "lengths", F.array("place", "guest").alias("guests"))
    best = found.groupBy("block").agg(F.min_by("place", F.struct("sequences", "island")).alias("place"))
    in_sequence = (rows.join(best, "block")
                   .select("block", F.explode(F.arrays_zip("pieces", "place")).alias("p"))
                   .groupBy("block", "p.place").agg(F.sort_array(F.collect_list("p.pieces")).alias("held")))
    offset = F.aggregate(F.slice("held", 1, F.col("i")), F.lit(0).cast("long"), lambda a, p: a + p["n"])
    return (in_sequence.select("block", "place", "held", F.posexplode("held").alias("i", "piece"))
            .select("piece.row.*", F.shiftleft("block", 32).bitwiseOR(F.col("place").cast("long")).alias("sequence_id"),
                    offset.alias("offset")))


def sequences(packed: DataFrame, *dealt_by: str) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``.

    ``pieces`` are the other columns of its pieces, in their order in the
    sequence. Rows already dealt out by columns that follow from
    ``sequence_id`` stay where they are if ``dealt_by`` names these columns.
    """
    others = [c for c in packed.columns if c not in ("sequence_id", "ids", *dealt_by)]
    parts = F.sort_array(F.collect_list(F.struct("offset", F.struct(*others).alias("piece"), "ids")))
    whole = F.aggregate(F.col("parts.ids"), F.lit(b""), lambda a, ids: F.concat(a, ids))
    return (packed.groupBy(*dealt_by, "sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.piece").alias("pieces"), whole.alias("ids")))


def _pack_the_rest(places: DataFrame, capacity: int) -> DataFrame:
    """``places`` with the pieces of each block's emptiest sequence packed again, all blocks together.

    Those pieces are marked ``moved``.
    """
    filled = places.groupBy("sequence_id").agg(F.sum("length").alias("filled"))
    emptiest = (filled.groupBy(F.shiftright("sequence_id", 32).alias("block"))
                .agg(F.min(F.struct("filled", "sequence_id")).alias("least")).select("least.sequence_id"))
    kept = places.join(emptiest, "sequence_id", "left_anti").withColumn("moved", F.lit(False))
    rest = pack(places.join(emptiest, "sequence_id").drop("sequence_id", "offset"), capacity)
    # numbers below 0 are free
    return kept.unionByName(rest.withColumn("sequence_id", -1 - F.col("sequence_id")).withColumn("moved", F.lit(True)))


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``pieces`` and ``ids``.

    ``ids`` are those of all its pieces, one after the other, as little-endian
    unsigned 16-bit integers; ``pieces`` says for each which part of which
    document it is and at which token it begins.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    # documents may share a doc_id, so pieces are told apart by a number of their own
    pieces = stage(token_pieces(docs, path).withColumn("row", F.monotonically_increasing_id()), "pieces")
    blocks = count_blocks(pieces)
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).cast("int")
    places = pack(pieces.select("doc_id", "piece", "row", "length"), block=block)
    if blocks > 1:
        places = _pack_the_rest(stage(places, "packing-places"), CAPACITY)
    else:
        places = places.withColumn("moved", F.lit(False))
    # both halves of a piece meet in its block's task, where most sequences are joined too, so ids are moved once
    halves = (pieces.withColumn("block", block)
              .unionByName(places.select(block.alias("block"), "row", "sequence_id", "offset", "moved"), allowMissingColumns=True))
    columns = ["doc_id", "piece", "start", "length", "offset", "sequence_id", "moved", "ids"]
    whole = (halves.repartitionById(blocks, F.col("block")).groupBy("block", "row")
             .agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns]).drop("row"))
    joined = sequences(whole.where("not moved").drop("moved"), "block")
    return joined.unionByName(sequences(whole.where("moved").drop("moved", "block"))) if blocks > 1 else joined


def placements(packed: DataFrame) -> DataFrame:
    """Where each piece of each document stands in packed sequences, with a checksum of the ids found there.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for sequence, pieces, ids in zip(*(batch[c].to_pylist() for c in ("sequence_id", "pieces", "ids"))):
                wide = memoryview(np.frombuffer(ids, ID_TYPE).astype("<u4"))
                for p in pieces:
                    part = wide[p["offset"]:p["offset"] + p["length"]]
                    out.append((p["doc_id"], p["piece"], p["start"], p["length"], crc32(part), sequence, p["offset"]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), PLACEMENT.types)], schema=PLACEMENT)

    return packed.select("sequence_id", "pieces", "ids").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, written, and where each piece stands in them."""
    return placements(stage(pack_documents(table(spark, data_dir, "documents")), "sequences"))
