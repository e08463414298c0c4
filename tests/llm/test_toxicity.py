import random

import pytest
from pyspark.sql import functions as F

from haulmetrics.llm import toxicity

SCHEMA = "doc_id bigint, text string, toxic int, passages string"
HARSH = ["grobbly", "grobblier", "snark", "vilestuff"]  # insults made up for this test


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts, a fifth of them with insults in one place, and odd rows."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(300)]
    rows = []
    for i in range(1500):
        text, toxic = rng.choices(plain, k=rng.randint(20, 90)), int(i % 5 == 0)
        if toxic:
            at = rng.randrange(len(text))
            text[at:at] = rng.choices(HARSH, k=4)
        rows.append((i, " ".join(text), toxic))
    rows += [(2000, None, 0), (2001, "", 0), (2002, rows[0][1], 1), (2002, rows[0][1], 1), (2003, "word " * 40_000 + "Snark! grobbly", None),
             (2004, "嗎 ไทย 42 !!", 0)]
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA).repartition(4).cache()


def test_held_out_posts_are_told_apart(posts):
    scored = toxicity.score_toxicity(posts, posts.where("doc_id % 3 > 0 or toxic is null").select("doc_id", "toxic"))
    rows = scored.join(posts.select("doc_id", "toxic", "text").distinct(), "doc_id").collect()
    assert scored.count() == posts.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id < 2000]
    assert sum(r.predicted == r.toxic for r in unseen) > 0.97 * len(unseen)
    for r in rows:
        if r.doc_id < 2000 and r.predicted and r.toxic:
            best = max(r.passages, key=lambda p: p.score)
            assert set(r.text.split()[best.first_word:best.last_word + 1]) & set(HARSH)
    odd = {r.doc_id: r for r in rows if r.doc_id >= 2000}
    assert odd[2000].score == odd[2001].score == odd[2004].score < 0.3 and odd[2003].passages[-1].last_word == 40_001


def test_without_labels_of_both_kinds_nothing_is_toxic(posts):
    few = posts.limit(50)
    for labels in (posts.where("toxic = 0"), posts.where("doc_id < 0")):
        assert {r.score for r in toxicity.score_toxicity(few, labels).collect()} == {0.0}
    assert toxicity.score_toxicity(posts.where("doc_id < 0"), posts).count() == 0


def best_segments(scores: list[int], start: int = 0) -> list[tuple[int, int, int]]:
    """Maximal segments by their definition: the best one, then those to its left and right."""
    spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(spans, key=lambda s: (s[0], s[1], -s[2]), default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return best_segments(scores[:a], start) + [(start + a, start + b - 1, total)] + best_segments(scores[b:], start + b)


def test_passages_equal_those_of_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([0, 0, 7, 13, 26, 41]) for _ in range(rng.randint(0, 25))]
        found = toxicity.find_passages([(i, s) for i, s in enumerate(scores) if s])
        assert found == best_segments([s or -10 for s in scores])


def test_weights_follow_counts_and_stems(spark):
    rows = [("insulting words", 1)] * 30 + [("insults fly", 1)] * 30 + [("plain words fly", 0)] * 60 + [("insulate walls", 0)] * 30
    learnt = toxicity.learn_weights(spark.createDataFrame(rows, "text string, toxic int"))
    known = toxicity.Scores(learnt)
    assert known["insulting"] > 0 and known["insultingly"] > 0 and known["plain"] == known["words"] == known["insulate"] == 0


def test_only_the_lexicon_reaches_the_driver(spark, monkeypatch, capsys):
    slurs = ["slur" + a + b for a in "abcdefghij" for b in "klmnopqrst"]  # made up for this test
    rows = [(f"{s} common", 1) for s in slurs + slurs[50:53] * 2] + [("plain common", 0)] * 2000
    labelled = spark.createDataFrame(rows, "text string, toxic int").repartition(8)
    weighed = toxicity.weigh_features(labelled, 106 / 2106)
    weighed.explain()
    assert "Broadcast" not in capsys.readouterr().out
    order = F.desc("toxic"), "feature"
    toxicity.first_rows(weighed, 12, *order).explain()
    assert "TakeOrdered" not in capsys.readouterr().out
    assert toxicity.first_rows(weighed, 12, *order).collect() == weighed.orderBy(*order).limit(12).collect()
    monkeypatch.setattr(toxicity, "LEXICON", 30)
    kept = weighed.where(F.greatest("weight", "without") > toxicity.DRIFT).orderBy(*order).limit(30)
    assert toxicity.learn_weights(labelled) == {r.feature: r.weight for r in kept.collect()} and kept.count() == 30
