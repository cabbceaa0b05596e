"""Toxicity scores from two character models of words, one per class.

Both are Kneser-Ney models over sequences of four characters. Each class has
its own counts of the full sequences; what they do not cover is left to one
shared lower order, whose counts come from both classes. A word's score is the
difference of its log-likelihoods under the toxic and the ordinary model,
divided by its length. As the lower order is shared, a rare expression that
neither class knows scores near zero, and a new form of a toxic word is
recognised by its known part. A document is judged by the mean over all its
words and by its strongest ones, as a few words can make a long text toxic; a
logistic curve turns both into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.functions.joins import broadcast_bounded
from betaframe.llm.tables import read_table
from betaframe.llm.tokens import text_groups


@dataclass(frozen=True)
class ToxicityRules:
    """``training_rows`` bounds the labelled rows that teach the model, ``calibration_rows`` those that fit the curve.

    Within these bounds every labelled row and every character sequence counts.
    """

    discount: float = 0.75
    threshold: float = 0.7
    strongest: int = 2
    training_rows: int = 1_000_000
    calibration_rows: int = 20_000


MAX_WORDS = 1_000_000


def word_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four-character sequences of padded words, as integers, and each word's number of them."""
    padded = [f"\x02\x02\x02{word}\x03" for word in words]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    codes = (codes & np.uint64(0xFFFF)) ^ (codes >> np.uint64(16)) * np.uint64(0x9E37)
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    keys = np.zeros(len(codes), dtype=np.uint64)
    for back in (3, 2, 1, 0):
        keys[3:] = keys[3:] << np.uint64(16) | codes[3 - back : len(codes) - back]
    inside = np.ones(len(codes), dtype=bool)
    starts = np.cumsum(lengths) - lengths
    for at in range(3):
        inside[starts + at] = False
    return keys[inside].view(np.int64), lengths - 3


@dataclass(frozen=True)
class WordModel:
    """Log ratios of the two classes: of known sequences, and of unknown ones by their first three characters."""

    sequences: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    @classmethod
    def from_counts(cls, keys: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, discount: float) -> "WordModel":
        order = np.argsort(keys.view(np.uint64))
        keys, counts = keys.view(np.uint64)[order], np.array([ordinary[order], toxic[order]], dtype=float)
        contexts, first = np.unique(keys >> np.uint64(16), return_index=True)
        if not len(keys):
            return cls(keys, np.zeros(0), contexts, np.zeros(0))
        place = np.repeat(np.arange(len(contexts)), np.diff([*first, len(keys)]))
        totals = np.add.reduceat(counts, first, axis=1)
        kinds = np.add.reduceat((counts > 0).astype(float), first, axis=1)
        # Share of a context's probability that goes to the shared lower order.
        left = np.where(totals > 0, discount * kinds / np.maximum(totals, 1), 1.0)
        own = np.maximum(counts - discount, 0) / np.maximum(totals, 1)[:, place]
        chance = own + left[:, place] * _shared_order(keys, discount)
        return cls(keys, np.log(chance[1] / chance[0]), contexts, np.log(left[1] / left[0]))

    def score(self, words: list[str]) -> np.ndarray:
        """The length-normalised log-likelihood difference of each word."""
        keys, lengths = word_sequences(words)
        if not len(self.sequences):
            return np.zeros(len(words))
        keys = keys.view(np.uint64)
        at = np.minimum(np.searchsorted(self.sequences, keys), len(self.sequences) - 1)
        context = keys >> np.uint64(16)
        near = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        unseen = np.where(self.contexts[near] == context, self.unseen[near], 0.0)
        ratios = np.where(self.sequences[at] == keys, self.ratios[at], unseen)
        return np.add.reduceat(ratios, np.cumsum(lengths) - lengths) / lengths


def _shared_order(keys: np.ndarray, discount: float) -> np.ndarray:
    """Probability of each sequence's last character given shorter contexts, from the sequences of both classes.

    As in any Kneser-Ney model, the lower orders count in how many different
    sequences a character was seen, not how often.
    """
    chance = np.full(len(keys), 1.0 / (1 + len(np.unique(keys & np.uint64(0xFFFF)))))
    for characters in (1, 2, 3):
        grams = keys & np.uint64((1 << 16 * characters) - 1)
        distinct, place, seen = np.unique(grams, return_inverse=True, return_counts=True)
        _, group = np.unique(distinct >> np.uint64(16), return_inverse=True)
        total, kinds = np.bincount(group, seen), np.bincount(group)
        own = np.maximum(seen - discount, 0) / total[group]
        chance = own[place] + (discount * kinds / total)[group][place] * chance
    return chance


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def count_sequences(docs: DataFrame) -> DataFrame:
    """(key, toxic, ordinary): in how many texts of each class the words with a sequence occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = Counter(), Counter()

        def totals() -> Iterator[pa.RecordBatch]:
            words = list(counters[0].keys() | counters[1].keys())
            if words:
                keys, lengths = word_sequences(words)
                distinct, place = np.unique(keys, return_inverse=True)
                counts = [np.repeat([float(counter[word]) for word in words], lengths) for counter in counters]
                sums = [pa.array(np.bincount(place, own).astype(np.int64)) for own in counts]
                yield pa.RecordBatch.from_arrays([pa.array(distinct), sums[1], sums[0]], ["key", "toxic", "ordinary"])

        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counters[toxic].update(_words(text))
                if len(counters[toxic]) > MAX_WORDS:
                    yield from totals()
                    counters = Counter(), Counter()
        yield from totals()

    found = docs.select("text", "toxic").mapInArrow(count, "key long, toxic long, ordinary long")
    return found.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def with_evidence(docs: DataFrame, model: WordModel, count: int) -> DataFrame:
    """``docs`` with the mean score of the distinct words of ``text``: ``__whole`` of all, ``__strongest`` of the top ``count``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in docs.schema.fields)
    at_text = [name.lower() for name in docs.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            texts = batch.column(at_text).to_pylist()
            for first, last in text_groups(texts):
                words = [_words(text) for text in texts[first:last]]
                missing = list(set().union(*words).difference(known))
                if len(known) + len(missing) > MAX_WORDS:
                    known.clear()
                    missing = list(set().union(*words))
                if missing:
                    known.update(zip(missing, shared.value.score(missing).tolist()))
                scores = [sorted(map(known.__getitem__, own), reverse=True) for own in words]
                evidence = [sum(own) / max(len(own), 1) for own in scores], [sum(own[:count]) / count for own in scores]
                columns = [*batch.slice(first, last - first).columns, *[pa.array(values, pa.float64()) for values in evidence]]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "__whole", "__strongest"])

    return docs.mapInArrow(score, f"{schema}, __whole double, __strongest double")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of the columns of ``evidence`` and an offset, with targets drawn in from 0 and 1 as in Platt scaling."""
    positive = toxic.sum()
    negative = len(toxic) - positive
    weights = np.zeros(evidence.shape[1] + 1)
    weights[-1] = np.log((positive + 0.01) / (negative + 1))
    if not positive or not negative:
        return weights
    target = np.where(toxic == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    features = np.column_stack([evidence, np.ones(len(evidence))])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - chance) - 1e-3 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
    return weights


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string"))


def learn(docs: DataFrame, labels: DataFrame, rules: ToxicityRules) -> tuple[WordModel, np.ndarray]:
    """The word model and the weights of its curve, from the labelled documents not held out.

    The labels are few enough to be broadcast, so no text is shuffled.
    """
    fold = _fold(F.col("doc_id"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(fold % 3 != 1)
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(fold % 3 != 1)
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    curve_part = F.floor(fold / 3) % 5 == 0

    teaching = known.where(~curve_part).orderBy(F.xxhash64("doc_id")).limit(rules.training_rows)
    counts = count_sequences(docs.join(broadcast_bounded(teaching, rules.training_rows), "doc_id"))
    counts = counts.toPandas().astype(np.int64)
    model = WordModel.from_counts(*(counts[name].to_numpy() for name in ("key", "toxic", "ordinary")), rules.discount)

    sample = known.where(curve_part).orderBy(F.xxhash64("doc_id")).limit(rules.calibration_rows)
    sample = broadcast_bounded(sample, rules.calibration_rows)
    seen = with_evidence(docs.join(sample, "doc_id").select("text", "toxic"), model, rules.strongest)
    seen = seen.select("toxic", "__whole", "__strongest").toPandas()
    return model, fit_curve(seen[["__whole", "__strongest"]].to_numpy(float), seen["toxic"].to_numpy(int))


def with_toxicity(docs: DataFrame, labels: DataFrame, rules: ToxicityRules | None = None) -> DataFrame:
    """``docs`` with ``__toxicity``, the probability that a text is toxic.

    ``labels`` (doc_id, toxic) teach the model, but for documents whose CRC-32
    of the id, modulo 3, is 1: these are held out. Labels that are null are
    left out; of several labels of a document the highest counts. Texts
    without words, null ones included, get the score of no evidence. Without
    labels of both classes all texts get the share of toxic labels.
    """
    rules = rules or ToxicityRules()
    model, weights = learn(docs, labels, rules)
    whole, strongest, offset = map(float, weights)
    score = 1 / (1 + F.exp(-(F.col("__whole") * whole + F.col("__strongest") * strongest + offset)))
    return with_evidence(docs, model, rules.strongest).withColumn("__toxicity", score).drop("__whole", "__strongest")


def score_toxicity(docs: DataFrame, labels: DataFrame, rules: ToxicityRules | None = None) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text); see ``with_toxicity``."""
    rules = rules or ToxicityRules()
    scored = with_toxicity(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), labels, rules)
    return scored.select(
        "doc_id",
        F.coalesce(_fold(F.col("doc_id")) % 3 == 1, F.lit(False)).alias("held_out"),
        F.col("__toxicity").alias("score"),
        (F.col("__toxicity") >= rules.threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, rules: ToxicityRules | None = None) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with all their columns."""
    rules = rules or ToxicityRules()
    return with_toxicity(docs, labels, rules).where(F.col("__toxicity") < rules.threshold).drop("__toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
