import numpy as np
import pytest

from haulmetrics.llm import bpe, token_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 70_000])
def test_slots_are_a_permutation(total):
    order = token_shards.slots(np.arange(total), total, "a")
    assert np.array_equal(np.sort(order), np.arange(total))
    assert total < 1000 or not np.array_equal(order, token_shards.slots(np.arange(total), total, "b"))


def test_shards_hold_all_tokens_and_are_read_from_any_slot(docs, no_docs, tokenizers, folder):
    path = f"{tokenizers}/{bpe.RANK_FILE}"
    sequences = token_shards.token_sequences(docs, path, 64).cache()
    index = token_shards.write_shards(*token_shards.in_training_order(sequences, "k"), folder, per_shard=100)
    rows = index.orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(sequences.count()))
    assert all(r.offset == r.slot % 100 * 128 for r in rows)
    read = list(token_shards.read_slots(index, folder, 0, len(rows), 64))
    assert sorted(t.tobytes() for t in read) == sorted(bytes(r.tokens) for r in sequences.collect())
    again = list(token_shards.read_slots(index, folder, 95, 30, 64))  # over a shard's edge
    assert len(again) == 30 and all(np.array_equal(a, b) for a, b in zip(again, read[95:125]))
    assert {i for r in rows for i in r.doc_ids} == {r.doc_id for r in docs.collect()}
    empty = token_shards.in_training_order(token_shards.token_sequences(no_docs, path, 64), "k")
    assert token_shards.write_shards(*empty, folder).count() == 0
