"""Near-duplicate documents by tensored MinHash banding, confirmed on full shingle sets.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form groups.

1. Every text gets two small collections of band values, each over two
   minhashes. A table key combines a value of the first collection with one of
   the second, so 2 x 10 bands (40 minhashes) serve 100 tables of four minhashes.
   A pair at exactly 0.75 shares no table with a probability of about 0.0006;
   above that the chance falls quickly.
2. Documents with equal sets are one class from here on. Classes that share a
   key are linked to the key's smallest member, never to each other, and what
   hangs together is a candidate cluster.
3. Inside a cluster, all full sets are compared. Clusters are dealt out as
   pairs of blocks of bounded size, so a very large one is spread over many
   tasks, and each task returns at most one link per document.

Documents without words have an empty set and are linked with nothing; those of
fewer than five words have their whole word sequence as the only shingle. Rows
that repeat a ``doc_id`` share its verdict; rows without one are kept. Extra columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import small_batches, stage, table

SHINGLE = 5
MIN_PERCENT = 75
BANDS = 10
BAND_HASHES = 2
#: Shingles in one block of a cluster, about 3 MB of text.
BLOCK_SHINGLES = 500_000


def _odd_numbers(name: str, n: int) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(f"{name} {i}") | 1 for i in range(n)], np.uint64)


PLACES = _odd_numbers("place", SHINGLE)
MINHASHES = _odd_numbers("minhash", 2 * BANDS * BAND_HASHES)
BAND_MIX = _odd_numbers("band", BAND_HASHES)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The text's set of shingles as sorted 64-bit hashes. Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(len(words), SHINGLE)
    if not length:
        return hashes
    count = len(words) - length + 1
    found = np.full(count, length, np.uint64)
    for place in range(length):
        found += hashes[place:place + count] * PLACES[place]
    return np.unique(_mix(found))


def _bands(found: np.ndarray) -> np.ndarray:
    lowest = np.array([(found * m).min() for m in MINHASHES], np.uint64).reshape(2 * BANDS, BAND_HASHES)
    return _mix((lowest * BAND_MIX).sum(axis=1, dtype=np.uint64) + np.arange(2 * BANDS, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set, and the two band collections."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            sizes, digests, left, right = [], [], [], []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                found = shingles(text)
                bands = _bands(found) if len(found) else np.empty(0, np.int64)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else str(doc_id).encode())
                left.append(bands[:BANDS])
                right.append(bands[BANDS:])
            bands = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["doc_id"], pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(left, bands), pa.array(right, bands)], ["doc_id", "n_shingles", "set_digest", "left", "right"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_digest binary, left array<long>, right array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it hangs together with, for all nodes of ``links`` (``a``, ``b``).

    Each round first hangs every node's larger neighbours, then its smaller
    ones, under the smallest neighbour, until nothing changes. Partial
    aggregation and split joins bear nodes with very many links.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        """Every neighbour of a node under the node's smallest neighbour."""
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a")

    def tidy(a: str, b: str, pairs: DataFrame) -> DataFrame:
        return pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    links, before = stage(tidy("a", "b", links), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = tidy("a", "b", large)
        small = hang(large)
        links = stage(tidy("a", "b", small.select("a", F.col("least").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("least").alias("b")))), "links")


def _linked(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join what is similar among ``rows``: each document to the smallest it hangs together with."""
    rows = rows.sort_values("doc_id", ignore_index=True)
    sets = [shingles(text) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(values)))])
    root, at = np.arange(len(sets)), 0
    for i, size in enumerate(sizes):
        held = codes[at:at + size]
        at += size
        counts = starts[held + 1] - starts[held]
        spots = np.arange(counts.sum()) + np.repeat(starts[held] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[spots], minlength=len(sets))
        near = np.flatnonzero(100 * shared[:i] >= MIN_PERCENT * (size + sizes[:i] - shared[:i]))
        if len(near):
            joined = np.unique(root[near])
            root[np.isin(root, joined) | (root == i)] = joined[0]
    ids = rows["doc_id"].to_numpy()
    moved = root != np.arange(len(sets))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def _confirmed(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links inside candidate clusters (``doc_id``, ``n_shingles``, ``cluster``), by full sets."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (docs.select("doc_id", "text").join(clusters.join(sizes, "cluster"), "doc_id")
             .select("doc_id", "text", "cluster", "blocks", block.alias("block"), partner.alias("partner"))
             .where("blocks = 1 or block != partner")
             .select("doc_id", "text", "cluster", F.least("block", "partner").alias("i"),
                     F.greatest("block", "partner").alias("j")))
    return dealt.groupBy("cluster", "i", "j").applyInPandas(_linked, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for every document."""
    found = stage(signatures(docs), "signatures")
    classes = stage(found.groupBy("set_digest").agg(F.min_by(F.struct("doc_id", "n_shingles", "left", "right"), "doc_id")
                                                    .alias("first")).select("set_digest", "first.*"), "set-classes")
    keys = classes.select("doc_id", F.explode(F.flatten(F.transform(
        "left", lambda x: F.transform("right", lambda y: F.xxhash64(x, y))))).alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    candidates = keys.join(shared, "key").select(F.col("doc_id").alias("a"), "b")
    clusters = components(candidates).select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    groups = components(_confirmed(docs, clusters.join(classes.select("doc_id", "n_shingles"), "doc_id")))
    roots = classes.select("set_digest", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_digest", F.coalesce("root", "doc_id").alias("component_id"))
    return (found.select("doc_id", "n_shingles", "set_digest").join(roots, "set_digest")
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))
