"""Documents made up for these tests, odd rows among them."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, row string, found int"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["stone", "river", "Élan", "walks", "blue", "seven", "of", "the", "mill", "grüne", "paper", "и"]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(12, 60))) + "." for _ in range(12)]
    near = prose[0].split()
    near[len(near) // 2] = "changed"
    return [None, "", "  \n\t ", "one two", "one two", *prose, prose[0], " ".join(near), prose[1].upper(),
            "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="session")
def docs(spark):
    """Null, empty, tiny, repeated, near-equal and very long texts; extra columns with names that operators use."""
    rows = [(i, text, "extra", i) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    import os

    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail("set TOKENIZER_DIR to the folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def folder(tmp_path):
    return f"file://{tmp_path}/files"
