import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulmetrics.llm import packing


def test_pieces_hold_the_ids_of_the_public_library(docs, tokenizers):
    path = f"{tokenizers}/{packing.TOKENIZER_FILE}"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = {}
    for r in packing.token_pieces(docs, path, 100).orderBy("doc_id", "piece").collect():
        held = pieces.setdefault(r.doc_id, [])
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert (r.start, r.length) == (len(held), len(ids)) and r.length <= 100
        held += ids
    for r in docs.collect():
        assert pieces[r.doc_id] == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]


def test_words_that_need_care(tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 8)
    path = f"{tokenizers}/{packing.TOKENIZER_FILE}"
    words, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = ["BEYOĞLU İLÇESİ.", "İ. İ! aİ, Çİ.İ.", "ILÇESI. iİ?!", "x" * 41 + ". " + "y" * 41 + " " + "x" * 41, "a ~ b~c. ~~", "  . ~.",
             "don't 's ' s\tt\r\n12,5 <|endoftext|> ﹏～", None]
    for some in (texts, texts[:4], texts[4:], texts[::-1]):
        for text, ids in zip(some, words.encode(some)):
            assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_latin_words_are_neither_normalised_nor_split(tokenizers):
    path = f"{tokenizers}/{packing.TOKENIZER_FILE}"
    words, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    words.tokenizer = None  # normalises and splits; costs more than the ids themselves
    text = "Every Straße leads ÉLAN to the młyn\nand DŽUNGLA"
    ids, = words.encode([text])
    assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_any_mix_of_characters_gets_the_ids_of_the_public_library(tokenizers):
    path = f"{tokenizers}/{packing.TOKENIZER_FILE}"
    words, tokenizer = packing.WordIds(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # made-up strings of Latin letters, combining marks, sigmas, Hangul parts, blanks and signs
    rng, latin = random.Random(3), "".join(map(chr, range(packing.LATIN_END)))
    pools = [latin, latin + "\u0300\u0307\u030c\u0338ΣσςKÅ\u1100\u1161가\u2028\u3000٣ﬁ😀", "aJsStTrReEİß12'’ \n\t.,!=<\u030c\u0338"]
    texts = ["".join(rng.choices(rng.choice(pools), k=rng.randint(0, 14))) for _ in range(5000)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_piece_has_a_place_and_sequences_are_full(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 150)
    pieces = spark.range(600).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length"),
                                     F.col("id").cast("string").cast("binary").alias("ids"), F.lit(1).alias("block"))
    packed = packing.pack(pieces, 100).cache()
    rows, held = packed.collect(), {}
    assert sorted(r.id for r in rows) == list(range(600)) and set(packed.columns) == {*pieces.columns, "sequence_id", "offset"}
    for r in rows:
        held.setdefault(r.sequence_id, []).append((r.offset, r.length, bytes(r.ids)))
    for parts in held.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert parts[-1][0] + parts[-1][1] <= 100
    blocks = 4
    assert len(held) <= -(-sum(r.length for r in rows) // 100) + blocks
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    assert whole == {k: b"".join(p[2] for p in parts) for k, parts in held.items()}


def test_what_blocks_leave_over_is_packed_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 150)
    pieces = spark.range(600).select("id", (F.pmod(F.xxhash64("id"), F.lit(20)) + 1).alias("length"))
    places = packing.pack(pieces, 1000).cache()
    least = -(-places.agg(F.sum("length")).first()[0] // 1000)
    whole = packing._pack_the_rest(places, 1000).cache()
    assert whole.select("id").distinct().count() == whole.count() == 600
    assert whole.select("sequence_id").distinct().count() == least < places.select("sequence_id").distinct().count()
    filled = whole.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n <> end or n > 1000").count() == 0


def test_the_search_improves_on_best_fit():
    lengths = [41, 41, 30, 30, 30, 29, 29, 28, 21, 21] * 3  # best fit in falling order needs one sequence more
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    plain = packing.best_fit([], [], order, lengths, 100)
    found = packing.evolve(lengths, [], 100, seed=1)
    assert sorted(i for group in found for i in group) == list(range(len(lengths)))
    assert len(found) <= len(plain) and all(sum(lengths[i] for i in group) <= 100 for group in found)


def test_packed_sequences_hold_the_tokens_of_all_documents(spark, docs, tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 8)  # several blocks, so that their emptiest sequences are packed again
    twice = docs.union(docs.where("doc_id = 5").withColumn("text", F.lit("another text under the same number")))
    packed = packing.pack_documents(twice).cache()
    tokenizer = Tokenizer.from_file(f"{tokenizers}/{packing.TOKENIZER_FILE}")
    found, places = {}, set()
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == sum(p.length for p in r.pieces) <= packing.CAPACITY
        for p in r.pieces:
            part = ids[p.offset:p.offset + p.length]
            found.setdefault(p.doc_id, []).append((p.start, part))
            places.add((p.doc_id, p.piece, p.start, p.length, zlib.crc32(np.array(part, "<u4").tobytes()), r.sequence_id, p.offset))
    want = {}
    for r in twice.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]
        want.setdefault(r.doc_id, []).extend((at, ids[at:at + packing.CAPACITY]) for at in range(0, len(ids), packing.CAPACITY))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert {tuple(r) for r in packing.placements(packed).collect()} == places


def test_no_documents(no_docs, tokenizers):
    assert packing.pack_documents(no_docs).count() == 0
