"""Toxic documents by multiple-instance learning.

Only whole documents carry labels, but a document is toxic because of some of
its sentences.  Each sentence gets a probability from a linear score over its
words and word stems, and a document's score is their noisy-or: the chance that
at least one sentence is toxic.  Training fits the sentence scores through that
noisy-or from document labels alone, so the same weights then locate the
offending sentences.  The small chances of harmless sentences add up, so scoring
takes off what a clean text of the same length may have: no text is rejected for
its length alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakecurate.llm.arrow_batches import map_texts, slices, strings
from lakecurate.llm.tables import saved
from lakecurate.session import Tables

TRAINING_DOCS = 20_000  # labelled documents that the weights are fitted on, at most
FEATURES = 4096  # words and stems with a weight
COUNTED_FEATURES = 200_000  # that a task holds before it passes their counts on
STEMS = (4, 5, 6, 7, 8)  # letters
PRIOR_DOCS = 50  # documents of the overall mix added to those that hold a feature
THRESHOLD = 0.7
DEVIATIONS = 3  # by which a text must pass the mean of clean texts of its length
TIE_BREAK = 0.01  # weight of the worst sentence, which orders the texts that don't
HELD_OUT = 1  # remainder of the id's checksum modulo 3

_SENTENCE_END = re.compile(r"[.!?\n]+")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


class Model(NamedTuple):
    """What tells toxic sentences; evidence is ``-log(1 - chance)``, which adds up over sentences."""

    weights: dict[str, float]  # by feature
    bias: float = -np.inf
    clean_mean: float = 0.0  # evidence of a sentence in clean documents
    clean_deviation: float = 0.0


def _features(token: str) -> list[str]:
    """The word and its stems; a stem ends in ``*``."""
    word = _EDGES.sub("", token)
    return [word, *(word[:size] + "*" for size in STEMS if len(word) >= size)] if word else []


def _sentences(text: str) -> list[tuple[int, str]]:
    """Sentences with their places; those without visible characters are left out."""
    found, start = [], 0
    for end in _SENTENCE_END.finditer(text):
        found.append((start, text[start:end.start()]))
        start = end.end()
    found.append((start, text[start:]))
    return [(place, sentence) for place, sentence in found if sentence.strip()]


def held_out(doc_id: Column) -> Column:
    """A third of all ids, chosen by checksum; their labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == HELD_OUT, F.lit(False))


def _count_features(training: DataFrame) -> DataFrame:
    """``feature, docs, toxic``: each task counts its documents before anything is shuffled."""
    def counts(docs: Counter, toxic: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(docs), pa.string()), pa.array(list(docs.values()), pa.int64()),
             pa.array([toxic[feature] for feature in docs], pa.int64())], ["feature", "docs", "toxic"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, toxic = Counter(), Counter()
        for batch in slices(batches, "text"):
            for text, label in zip(strings(batch, "text"), batch.column("toxic").to_pylist()):
                own = {feature for token in set(text.lower().split()) for feature in _features(token)}
                docs.update(own)
                if label:
                    toxic.update(own)
            if len(docs) > COUNTED_FEATURES:
                yield counts(docs, toxic)
                docs.clear()
                toxic.clear()
        yield counts(docs, toxic)

    return map_texts(training.select("text", "toxic"), counted, "feature string, docs long, toxic long").groupBy(
        "feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))


def _sentence_features(training: DataFrame, known: dict[str, int]) -> DataFrame:
    """One row per document: its label, number of sentences, and each known feature with its sentence."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, places, features = [], [], []
            for text in strings(batch, "text"):
                sentences = _sentences(text.lower())
                pairs = [(place, known[feature]) for place, (_, sentence) in enumerate(sentences)
                         for token in sentence.split() for feature in _features(token) if feature in known]
                counts.append(len(sentences))
                places.append([place for place, _ in pairs])
                features.append([feature for _, feature in pairs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(counts, pa.int32()), pa.array(places, pa.list_(pa.int32())),
                 pa.array(features, pa.list_(pa.int32()))], ["toxic", "sentences", "places", "features"])

    return map_texts(
        training.select("text", "toxic"), found, "toxic int, sentences int, places array<int>, features array<int>")


def fit_noisy_or(toxic: np.ndarray, sentences: np.ndarray, doc: np.ndarray, place: np.ndarray, feature: np.ndarray,
                 start: np.ndarray, steps: int = 400, rate: float = 0.1, pull: float = 1e-5) -> tuple[np.ndarray, float]:
    """Feature weights and bias that maximise the likelihood of document labels under the noisy-or.

    ``doc``, ``place`` and ``feature`` list every known feature in a sentence.
    Sentences without one share the bias, so only their number per document
    counts.  Weights begin at ``start`` and are pulled towards it: an insult that
    always stood beside others keeps its weight though they explain the label.
    """
    features = len(start)
    keys, sentence = np.unique(doc.astype(np.int64) << 32 | place, return_inverse=True)
    owner = keys >> 32
    plain = sentences - np.bincount(owner, minlength=len(toxic))
    theta = np.append(start, -6.0)
    mean, square = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-(theta[-1] + np.bincount(sentence, theta[feature], len(keys)))))
        bias_chance = 1 / (1 + np.exp(-theta[-1]))
        clean = np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), len(toxic)) + plain * np.log1p(-bias_chance)
        # Slope of the log likelihood in log(1 - chance), for clean documents and for toxic ones.
        slope = np.where(toxic > 0, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), 1.0)
        by_sentence = -slope[owner] * chance
        gradient = np.append(np.bincount(feature, by_sentence[sentence], features),
                             by_sentence.sum() - (slope * plain).sum() * bias_chance) / len(toxic)
        gradient[:-1] -= pull * (theta[:-1] - start)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # a harmless word doesn't excuse an insult beside it
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> Model:
    """The model fitted on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``max_docs`` labelled documents, those whose ids hash lowest, are
    used; held-out ids and null labels never are.  Without a toxic example every
    text scores 0.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    training = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "training-documents")
    total, toxic = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic or toxic == total:
        return Model({})
    # A word and its stems share the evidence, so each begins with a fifth of its
    # log odds against the overall mix.  The odds are drawn towards the mix where few
    # documents hold the feature.
    overall = toxic / total
    share = (F.col("toxic") + PRIOR_DOCS * overall) / (F.col("docs") + PRIOR_DOCS)
    odds = F.log(share / (1 - share)) - float(np.log(overall / (1 - overall)))
    known = {row.feature: row.odds for row in _count_features(training).where("toxic >= 2").select(
        "feature", odds.alias("odds")).where("odds > 1").orderBy(F.desc("odds"), "feature").limit(FEATURES).collect()}
    if not known:
        return Model({})
    rows = _sentence_features(training, {feature: i for i, feature in enumerate(known)}).toArrow()
    places, found = rows.column("places").combine_chunks(), rows.column("features").combine_chunks()
    labels, sentences = rows.column("toxic").to_numpy(), rows.column("sentences").to_numpy()
    doc = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
    place, feature = places.flatten().to_numpy(), found.flatten().to_numpy()
    start = 0.2 * np.array(list(known.values()))
    weights, bias = fit_noisy_or(labels, sentences, doc, place, feature, start)
    return Model({name: float(weight) for name, weight in zip(known, weights) if weight > 0}, bias,
                 *_clean_evidence(labels, sentences, doc, place, feature, start))


def _clean_evidence(toxic: np.ndarray, sentences: np.ndarray, doc: np.ndarray, place: np.ndarray, feature: np.ndarray,
                    start: np.ndarray) -> tuple[float, float]:
    """Mean and standard deviation of the evidence in a sentence of clean documents.

    Each half of the documents is judged by weights fitted on the other one, as
    the documents that weights are fitted on look cleaner than new ones.
    """
    total = evidence = squares = 0.0
    for half in (0, 1):
        fitted, judged = np.arange(len(toxic)) % 2 == half, (np.arange(len(toxic)) % 2 != half) & (toxic == 0)
        new_number, own = np.cumsum(fitted) - 1, fitted[doc]
        weights, bias = fit_noisy_or(
            toxic[fitted], sentences[fitted], new_number[doc[own]], place[own], feature[own], start)
        own = judged[doc]
        _, sentence = np.unique(doc[own].astype(np.int64) << 32 | place[own], return_inverse=True)
        known = np.logaddexp(0, bias + np.bincount(sentence, weights[feature[own]]))
        plain, others = np.logaddexp(0, bias), sentences[judged].sum() - len(known)
        total += len(known) + others
        evidence += known.sum() + others * plain
        squares += (known**2).sum() + others * plain**2
    mean = evidence / max(total, 1)
    return float(mean), float(np.sqrt(max(squares / max(total, 1) - mean**2, 0)))


class _TokenScores(dict):
    """Score of each token seen; emptied when it has grown large."""

    def __init__(self, weights: dict[str, float]):
        self._weights = weights

    def __missing__(self, token: str) -> float:
        if len(self) > 100_000:
            self.clear()
        score = self[token] = sum(self._weights.get(feature, 0.0) for feature in _features(token))
        return score


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc, score, offending`` for every row of ``docs (text, ...)``.

    ``doc`` is the row as it came.  ``offending`` lists the sentences that are
    more likely toxic than not, with their place in the text.  Null and blank
    texts score 0.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TokenScores(model.weights)
        for batch in slices(batches, "text"):
            scores, offending = [], []
            for text in strings(batch, "text"):
                sentences = _sentences(text)
                odds = model.bias + np.array(
                    [sum(map(tokens.__getitem__, sentence.lower().split())) for _, sentence in sentences])
                chance = 1 / (1 + np.exp(-odds))
                usual = model.clean_mean * len(odds) + DEVIATIONS * model.clean_deviation * len(odds)**0.5
                evidence = max(np.logaddexp(0, odds).sum() - usual, 0) + TIE_BREAK * chance.max(initial=0)
                scores.append(float(-np.expm1(-evidence)))
                offending.append([{"start": sentences[i][0], "sentence": sentences[i][1], "score": float(chance[i])}
                                  for i in np.flatnonzero(odds > 0)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.struct(
                    [("start", pa.int32()), ("sentence", pa.string()), ("score", pa.float64())])))],
                ["doc", "score", "offending"])

    own = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), "text")
    sentence = StructType().add("start", "integer").add("sentence", "string").add("score", "double")
    schema = own.select("doc").schema.add("score", "double").add("offending", ArrayType(sentence))
    return map_texts(own, scored, schema)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with its columns."""
    return score_documents(docs, train(docs, labels)).where(F.col("score") < THRESHOLD).select("doc.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from weights learnt on the labels that aren't held out."""
    tables = Tables(spark, tables_dir)
    docs = tables.read("documents").select("doc_id", "text")
    return score_documents(docs, train(docs, tables.read("labels"))).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
