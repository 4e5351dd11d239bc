"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and skip-grams (pairs with one word left
out), each counted once per text. FTRL-proximal keeps a learning rate per
coordinate and, through its L1 term, leaves the weight of most coordinates at
exactly zero, so the fitted model is a short list of weights that every task
can hold. Only texts and their labels are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accountpulse.llm.text_arrays import TextRun, distinct, mix, prefix_hashes, span_hashes, text_runs, words

BITS = 20
# The model is fitted on at most so many labelled texts of each label, those
# with the smallest hashes of their keys.
SAMPLE_ROWS = 3_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 1.0

MODEL = T.StructType([T.StructField("feature", T.LongType()), T.StructField("weight", T.DoubleType())])
BIAS = 1 << BITS


def features(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) of every word, pair and skip-gram of the run."""
    found = words(run)
    one = span_hashes(prefix_hashes(run.data, lower=True), found.starts, found.ends)
    hashes, docs = [one], [found.docs]
    for gap in (1, 2):
        left, right = one[:-gap], one[gap:]
        same = found.docs[: len(left)] == found.docs[gap:]
        hashes.append(mix(left[same] * np.uint64(2 * gap + 1) + right[same]))
        docs.append(found.docs[gap:][same])
    return np.concatenate(docs), (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """Weights as FTRL-proximal keeps them: sums of gradients and of their squares."""

    def __init__(self) -> None:
        self.z = np.zeros(BIAS + 1)
        self.n = np.zeros(BIAS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(z.shape, L1)
        if isinstance(at, slice) or at[-1] == BIAS:
            l1[-1] = 0.0  # the bias is free
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, label: int) -> None:
        """``at``: distinct features of one text, the bias last."""
        w, n = self.weights(at), self.n[at]
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + g * g


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts: list[np.ndarray] = []
    labels: list[int] = []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for run in text_runs(batch["text"]):
            docs, found = features(run)
            pairs = distinct((docs << (BITS + 1)) | found)
            bounds = np.searchsorted(pairs >> (BITS + 1), np.arange(run.size + 1))
            found = (pairs & ((1 << (BITS + 1)) - 1)).astype(np.int32)
            texts += [np.append(found[a:b], np.int32(BIAS)) for a, b in zip(bounds, bounds[1:], strict=False)]
    model = Ftrl()
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(texts)):
            model.learn(texts[i], labels[i])
    weights = model.weights(slice(None))
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The model (feature, weight), fitted on a bounded sample of labelled texts.

    ``docs`` has (key, text) and ``labels`` (key, label); a key that is labelled
    more than once takes the largest label, and null keys and labels are left
    out. Each label gives at most ``rows`` texts. Without any labelled text the
    model is empty and every score is 0.5.
    """
    labels = labels.where("label IN (0, 1)").dropna().groupBy("key").agg(F.max("label").cast("int").alias("label"))
    draw = F.xxhash64("key", F.lit("sample"))
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).orderBy(draw, "key").limit(rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    # Bounded by 2 * rows keys, so it can be sent to every task.
    sample = docs.select("key", "text").join(F.broadcast(chosen), "key").orderBy(draw, "key", "text").limit(2 * rows)
    return sample.select("text", "label").coalesce(1).mapInArrow(_fit, MODEL)


def _scores(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    weights = np.zeros(BIAS + 1)
    at, values = model.value
    weights[at] = values
    for batch in batches:
        for run in text_runs(batch["text"]):
            docs, found = features(run)
            hit = weights[found] != 0
            pairs = distinct((docs[hit] << (BITS + 1)) | found[hit])
            total = np.bincount(pairs >> (BITS + 1), weights[pairs & ((1 << (BITS + 1)) - 1)], run.size) + weights[BIAS]
            score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            rows = batch["row"].slice(run.first, run.size)
            yield pa.RecordBatch.from_arrays([rows, pa.array(score)], ["row", "score"])


def score_toxicity(docs: DataFrame, model: DataFrame, text: str = "text", with_text: bool = False) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; null texts count as empty.

    The text itself is only returned ``with_text``; a column named score is replaced.
    """
    fitted = model.toPandas()  # a few thousand weights: at most one per coordinate
    sent = docs.sparkSession.sparkContext.broadcast((fitted["feature"].to_numpy(int), fitted["weight"].to_numpy(float)))
    names = [c for c in docs.columns if c.lower() != "score" and (with_text or c != text)]
    rows = docs.select(F.struct(*names).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(lambda batches: _scores(batches, sent), schema).select("row.*", "score")
