import random

import numpy as np
import pytest
import tiktoken

from haulmetrics.llm import bpe


@pytest.fixture(scope="module")
def path(tokenizers):
    return f"{tokenizers}/{bpe.RANK_FILE}"


def test_ids_equal_the_public_library_and_decode_to_the_text(docs, no_docs, path):
    codec = bpe.Codec(path)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]
    assert bpe.encode(no_docs, path).count() == 0


def test_random_letter_runs_merge_as_in_the_public_library(path):
    codec = bpe.Codec(path)
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice("aaabentioñ") for _ in range(rng.randint(1, 600)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)
