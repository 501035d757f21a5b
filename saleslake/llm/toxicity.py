"""Toxicity scores from character n-grams, weighted by naive Bayes log-count ratios.

Each document is the set of its hashed byte n-grams. The log ratio of an n-gram's frequency among
toxic and clean texts scales its feature, and a regularised logistic regression over the scaled
features gives the final weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.llm.storage import Scratch

ORDERS = (4, 5, 6)
BUCKETS = 1 << 20
#: Bytes hashed at a time, which bounds memory for very long texts.
WINDOW = 1 << 22


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text between two spaces, in portions."""
    raw = np.frombuffer(f" {(text or '').lower()} ".encode(), np.uint8)
    for at in range(0, len(raw), WINDOW):
        part = raw[at : at + WINDOW + max(ORDERS) - 1].astype(np.uint32)
        code = part
        for n in range(2, min(max(ORDERS), len(part)) + 1):
            code = code[:-1] * np.uint32(0x01000193) + part[n - 1 :]
            if n in ORDERS:
                yield (code * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(12)


@dataclass
class Classifier:
    """A linear classifier over the presence of selected n-grams."""

    #: For every bucket its feature number, 0 for none.
    feature: np.ndarray
    #: Weight of every feature number.
    weight: np.ndarray
    bias: float

    def present(self, text: str | None) -> np.ndarray:
        """Numbers of the features that a text has."""
        found = [f[f > 0] for f in (self.feature[codes] for codes in ngrams(text))]
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint16)

    def score(self, text: str | None) -> float:
        """Estimated probability that a text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weight[self.present(text)].sum(), -500, 500))))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 6_000, penalty: float = 1.0) -> Classifier:
    """Fit on documents joined to ``labels`` (doc_id, toxic 0 or 1).

    Uses at most about ``max_rows`` labelled rows, drawn by a hash of their ids, and the
    ``max_features`` n-grams whose frequency differs most significantly between the classes. Labels
    that are null or belong to no document are ignored. Without examples of both classes every text
    gets the share of toxic rows, smoothed.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("labelled"), (F.col("toxic") > 0).alias("toxic")).distinct()
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_rows pairs of an id and a flag, so the table may go to every executor.
    rows = scratch.save(docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("toxic", "text"), "examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_ngram = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                codes = list(ngrams(text.as_py()))
                with_ngram[int(toxic), np.unique(np.concatenate(codes)) if codes else []] += 1
        for at in range(0, BUCKETS, 1 << 17):
            used = at + np.flatnonzero(with_ngram[:, at : at + (1 << 17)].sum(0))
            yield pa.record_batch([pa.array(used), *map(pa.array, with_ngram[:, used])], ["bucket", "clean", "toxic"])

    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = size.get(False, 0), size.get(True, 0)
    neutral = Classifier(np.zeros(BUCKETS, np.uint16), np.zeros(1), float(np.log((toxic + 1) / (clean + 1))))
    if not clean or not toxic:
        return neutral
    counts = rows.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    ratio = F.log(((F.col("t") + 1) / (toxic + 2)) / ((F.col("c") + 1) / (clean + 2)))
    error = F.sqrt(1 / (F.col("t") + 1) + 1 / (F.col("c") + 1))
    best = counts.where("c + t >= 5").select("bucket", ratio.alias("ratio"), F.abs(ratio / error).alias("z")).orderBy(F.desc("z"), "bucket").limit(max_features).collect()
    feature, ratios = np.zeros(BUCKETS, np.uint16), np.zeros(len(best) + 1)
    for i, r in enumerate(best, 1):
        feature[r["bucket"]], ratios[i] = i, r["ratio"]
    select = Classifier(feature, ratios, 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [select.present(t.as_py()).astype(np.int32) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    examples = rows.mapInArrow(present, "toxic boolean, features array<int>").toArrow()
    weight, bias = _regress(examples, ratios, neutral.bias, penalty)
    return Classifier(feature, weight * ratios, bias)


def _regress(examples: pa.Table, ratios: np.ndarray, bias: float, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression over the scaled features, by gradient steps with momentum; both classes weigh the same."""
    lists = examples.column("features").combine_chunks()
    features, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    target, scale = examples.column("toxic").to_numpy().astype(float), ratios[features]
    weight, n = np.zeros(len(ratios)), len(sizes)
    share = np.where(target > 0, n / 2 / target.sum(), n / 2 / (n - target.sum()))
    # The largest eigenvalue of the curvature, by power iteration, gives a safe step.
    v = np.ones(len(ratios))
    for _ in range(10):
        v /= np.linalg.norm(v)
        v = np.bincount(features, scale * np.bincount(row, scale * v[features], n)[row], len(ratios)) + 1e-9
    step, speed, bias_speed = 1 / (share.max() * (np.linalg.norm(v) + n) / 4 + penalty), np.zeros(len(ratios)), 0.0
    for t in range(400):
        ahead, bias_ahead = weight + t / (t + 3) * speed, bias + t / (t + 3) * bias_speed
        margin = bias_ahead + np.bincount(row, scale * ahead[features], n)
        error = share * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - target)
        moved = ahead - step * (np.bincount(features, scale * error[row], len(ratios)) + penalty * ahead)
        bias_moved = bias_ahead - step * error.sum()
        speed, bias_speed, weight, bias = moved - weight, bias_moved - bias, moved, bias_moved
    return weight, float(bias)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """doc_id and the score of every whole text, a row per input row; null texts score as empty ones."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [classifier.score(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; a classifier is fitted on ``labels`` first."""
    classifier = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([classifier.score(t.as_py()) < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
