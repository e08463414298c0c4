"""Find toxic passages, and from them toxic documents.

1. **Word weights.** Labelled documents tell how much likelier a word is in
   toxic ones. The share of toxic documents among those with a word has a
   Dirichlet prior, centred on the share of the word's first letters, which has
   one in turn. So rare words lean on their stems, and words of which little is
   known weigh nothing.
2. **Passages.** Every word adds its log-odds less a fixed ``DRIFT``, so that
   ordinary text counts down. One pass over the words finds all segments whose
   score can't be raised by making them longer or shorter.
3. **Significance.** Best scores of random text follow an extreme-value
   distribution. Its two parameters come from the words and the texts of all
   documents, and tell how often text of the same length scores as high by
   chance. A document's evidence is that of its best passage.
4. **Probability.** Labelled documents that had no part in the weights turn
   evidence into the probability of being toxic.

Each worker keeps the words and stems that speak for toxic text, ``LEXICON`` at
most. They are learnt from up to ``MAX_LABELLED`` labelled documents; all
documents are scored and counted.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmetrics.llm.common import small_batches, stage, table

#: Labelled documents to learn from; of more, a random part is taken.
MAX_LABELLED = 200_000
#: Words and stems that each worker keeps.
LEXICON = 50_000
#: One labelled document in so many turns evidence into probability instead of teaching words.
CALIBRATING = 5
#: Documents that the prior of a word's share counts for.
PRIOR = 10.0
DRIFT = 1.0
STEMS = (4, 5, 6, 7, 8)
#: Passages that chance brings about less often than this, per document, are reported.
SIGNIFICANT = 0.05
TOXIC_FROM = 0.3
#: Times that ordinary text is told apart anew.
REFITS = 3

#: Thai, Lao, Japanese and Chinese letters: there each letter is taken as a word.
UNSPACED = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
WORDS = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+")
#: Features counted in a worker before it passes them on.
COUNTED = 200_000


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def features(word: str) -> list[str]:
    """The stems of a word, shortest first, and the word itself, marked by a blank."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + " "]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents features occur."""
    def counted() -> pa.RecordBatch:
        known = list(counts[0] | counts[1])
        return pa.RecordBatch.from_pydict({"feature": pa.array(known, pa.string()),
                                           "toxic": pa.array([counts[1][f] for f in known], pa.int64()),
                                           "other": pa.array([counts[0][f] for f in known], pa.int64())})

    counts = [Counter(), Counter()]
    for batch in batches:
        for rows in small_batches([batch]):
            for text, toxic in zip(rows["text"], rows["toxic"]):
                counts[toxic].update({f for word in set(words(text)) for f in features(word)})
            if len(counts[0]) + len(counts[1]) > COUNTED:
                yield counted()
                counts = [Counter(), Counter()]
    yield counted()


def weigh_features(labelled: DataFrame, share: float) -> DataFrame:
    """Every ``feature`` with its log-odds, ``weight``, those it would have ``without`` its own counts, and its ``toxic`` documents.

    ``share`` is that of toxic documents among the ``labelled``.
    """
    counts = stage(labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
                   .mapInArrow(_feature_counts, "feature string, toxic long, other long")
                   .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxic-words")
    word = F.rtrim("feature")
    stems = F.transform(F.filter(F.array(*map(F.lit, STEMS)), lambda n: n <= F.length(word)),
                        lambda n: F.substring(word, F.lit(1), n))
    stems = F.array_distinct(F.concat(stems, F.array("feature")))
    # a merge join: the counts are small as files, but many times as large in the memory of a broadcast
    known = (counts.select("feature", F.explode(stems).alias("stem"))
             .join(counts.withColumnRenamed("feature", "stem").hint("merge"), "stem")
             .groupBy("feature").agg(F.sort_array(F.collect_list(F.struct(F.length("stem").alias("n"), "toxic", "other"))).alias("stems")))
    shrunk = lambda prior, stem: (stem["toxic"] + PRIOR * prior) / (stem["toxic"] + stem["other"] + PRIOR)
    estimate = lambda stems: F.aggregate(stems, F.lit(share), shrunk)
    weigh = lambda part: F.log(part / (1 - part)) - math.log(share / (1 - share))
    return known.select("feature", F.element_at("stems", -1)["toxic"].alias("toxic"), weigh(estimate(F.col("stems"))).alias("weight"),
                        weigh(estimate(F.slice("stems", 1, F.size("stems") - 1))).alias("without"))


def first_rows(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """The first ``n`` rows in this order, for ``collect``.

    Partitions follow the order and are asked one after the other, so the
    driver gets few rows more than ``n``; a sorted limit sends it ``n`` from each.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order).limit(n)


def learn_weights(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the features that speak for toxic text, and of longer ones that differ; at most ``LEXICON``.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A word has the weight of its longest known feature.
    """
    n_toxic, n_all = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n_all:
        return {}
    kept = weigh_features(labelled, n_toxic / n_all).where(F.greatest("weight", "without") > DRIFT)
    return {r.feature: r.weight for r in first_rows(kept.select("feature", "toxic", "weight"), LEXICON, F.desc("toxic"), "feature").collect()}


class Scores(dict):
    """What each word adds to a passage in tenths, by its longest known feature; 0 for words that don't speak for toxic text."""

    def __init__(self, lexicon: dict[str, float], size: int = 500_000):
        self.lexicon, self.size = lexicon, size

    def __missing__(self, word: str) -> int:
        if len(self) >= self.size:
            self.clear()
        weight = next((self.lexicon[f] for f in reversed(features(word)) if f in self.lexicon), 0.0)
        self[word] = score = max(round(10 * (weight - DRIFT)), 0)
        return score


def find_passages(scores: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """All maximal scoring segments: first word, last word and score in tenths.

    ``scores`` are the places and scores of the words above 0; any other word
    takes ``DRIFT`` away. Each segment remembers the nearest one before it that
    begins at a lower sum, so the time grows with the number of words only.
    """
    found: list[tuple[int, int, int, int, int]] = []  # first, last, sum before, sum after, the lower one before
    total = seen = 0
    for place, score in scores:
        low = total - round(10 * DRIFT) * (place - seen)
        first, total, seen = place, low + score, place + 1
        before = len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= total:
                break
            first, _, low, _, link = found[before]
            del found[before:]
            before = link
        found.append((first, place, low, total, before))
    return [(first, last, high - low) for first, last, low, high, _ in found]


PASSAGE = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])
MARK = pa.struct([("score", pa.float64()), ("times", pa.int32())])


def scan(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, its maximal ``passages``, and ``marks``, how often each word score occurs."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("passages", pa.list_(PASSAGE)), ("marks", pa.list_(MARK))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Scores(lexicon)
        for batch in batches:
            for rows in small_batches([batch]):
                out = []
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    scores = list(map(known.__getitem__, words(text)))
                    marked = [(place, score) for place, score in enumerate(scores) if score]
                    out.append((doc_id, len(scores),
                                [{"first_word": a, "last_word": b, "score": s / 10} for a, b, s in find_passages(marked)],
                                [{"score": s / 10, "times": n} for s, n in Counter(s for _, s in marked).items()]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, passages array<struct<first_word int, last_word int, score double>>, "
             "marks array<struct<score double, times int>>")


@dataclass
class Chance:
    """How well random text scores: of n words, one in exp(-k * n * exp(-rate * score)) texts stays below ``score``."""

    rate: float
    k: float

    def expected(self, score: Column, n_words: Column) -> Column:
        """How many passages that score as high a random text of this length holds."""
        return self.k * n_words * F.exp(-self.rate * score)


def _best(scanned: DataFrame) -> Column:
    return F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))


def _fit(scanned: DataFrame) -> Chance:
    words, mark = F.coalesce(F.sum("n_words"), F.lit(0)), F.col("mark")
    n_words = scanned.agg(words).first()[0]
    marks = {r.score: r.n / n_words for r in scanned.select(F.explode("marks").alias("mark"))
             .groupBy(mark["score"].alias("score")).agg(F.sum(mark["times"]).alias("n")).collect()}
    if not marks:
        return Chance(1.0, 1.0)
    growth = lambda rate: (sum(p * math.exp(rate * s) for s, p in marks.items())
                           + (1 - sum(marks.values())) * math.exp(-rate * DRIFT) - 1)
    low, high = 0.0, 100 / max(marks)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if growth(middle) > 0 else (middle, high)
    rate = max(low, 1e-3)
    return Chance(rate, 1 / scanned.where("n_words > 0").agg(F.avg(F.col("n_words") * F.exp(-rate * _best(scanned)))).first()[0])


def fit_chance(scanned: DataFrame) -> Chance:
    """The extreme-value distribution of the best scores of ordinary text.

    Its rate follows from how often each word score occurs, and ``k`` then from
    the best scores. All documents count at first; then those with significant
    passages are left out, as these are not ordinary text.
    """
    chance = _fit(scanned)
    for _ in range(REFITS):
        chance = _fit(scanned.where(chance.expected(_best(scanned), F.col("n_words")) >= SIGNIFICANT))
    return chance


def evidence(scanned: DataFrame, chance: Chance) -> DataFrame:
    """``scanned`` with its ``evidence``: how unlikely chance makes a best passage like this one, on a double log scale."""
    expected = chance.expected(_best(scanned), F.col("n_words"))
    by_chance = F.when(_best(scanned) > 0, -F.expm1(-expected)).otherwise(1.0)
    return scanned.withColumn("evidence", F.log1p(-F.log(F.greatest(by_chance, F.lit(1e-300)))))


def fit_probability(judged: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn ``evidence`` into log-odds of ``toxic``, by logistic regression over rounded evidence."""
    bins = [tuple(r) for r in judged.groupBy(F.round("evidence", 1), "toxic").count().collect()]
    slope, offset = 1.0, 0.0
    for _ in range(50):
        gradient, curve = [-0.01 * slope, 0.0], [0.01, 0.0, 1e-6]  # a little pull towards 0 keeps perfectly parted classes finite
        for x, toxic, n in bins:
            p = 1 / (1 + math.exp(-max(min(slope * x + offset, 30.0), -30.0)))
            gradient = [gradient[0] + n * (toxic - p) * x, gradient[1] + n * (toxic - p)]
            w = n * p * (1 - p)
            curve = [curve[0] + w * x * x, curve[1] + w * x, curve[2] + w]
        size = max(curve[0] * curve[2] - curve[1] ** 2, 1e-9)
        steps = ((curve[2] * gradient[0] - curve[1] * gradient[1]) / size, (curve[0] * gradient[1] - curve[1] * gradient[0]) / size)
        slope, offset = (value + max(min(step, 1.0), -1.0) for value, step in zip((slope, offset), steps))
    return max(slope, 0.0), offset


def choose_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the labelled documents to learn from, about ``MAX_LABELLED`` at most.

    Of documents with the same text one is taken.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1))) < MAX_LABELLED
    return stage(docs.select("doc_id", "text").join(F.broadcast(labels.where(part)), "doc_id")
                 .groupBy(F.xxhash64("text").alias("same")).agg(F.min(F.struct("doc_id", "toxic")).alias("row"))
                 .select("row.*"), "toxic-labels")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's probability of being toxic, and its toxic passages.

    ``docs`` have ``doc_id`` and ``text``, ``labels`` have ``doc_id`` and
    ``toxic`` (0 or 1). Returned: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1
    from ``TOXIC_FROM``) and the significant ``passages`` (first and last word,
    counted from 0, and score).

    Null texts count as empty; they have the score of texts without any toxic
    word. Rows that repeat a ``doc_id`` are scored one by one. Labels that are
    null or belong to no document teach nothing; if none is left of either
    kind, every score is 0. Extra columns play no part.
    """
    chosen = choose_labelled(docs, labels)
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATING)) == 0
    lexicon = learn_weights(docs.select("doc_id", "text").join(F.broadcast(chosen.where(~calibrates)), "doc_id"))
    scanned = stage(scan(docs, lexicon), "toxic-passages")
    chance = fit_chance(scanned)
    judged = evidence(scanned, chance)
    slope, offset = fit_probability(judged.join(F.broadcast(chosen.where(calibrates)), "doc_id"))
    score = 1 / (1 + F.exp(-(slope * F.col("evidence") + offset))) if lexicon else F.lit(0.0)
    significant = F.filter("passages", lambda p: chance.expected(p["score"], F.col("n_words")) < SIGNIFICANT)
    return judged.select("doc_id", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"),
                         significant.alias("passages"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by what three quarters of the labels teach; ``held_out`` marks the last quarter."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return (score_toxicity(docs, labels.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))
