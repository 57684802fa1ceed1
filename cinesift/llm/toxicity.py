"""Toxicity scores from a logistic model over hashed word n-grams.

The model learns with FTRL-proximal (McMahan et al., "Ad Click Prediction: a
View from the Trenches", 2013): every weight has its own learning rate, and L1
regularization leaves all but a few weights at zero.  The rest is small enough
to send to every task, which scores texts without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.llm.sampling import bounded_sample

#: Weights are kept in a table of 2**SPACE entries; that bounds what is broadcast.
SPACE = 22
#: ASCII capitals to lower case, other ASCII characters but letters, digits and apostrophes to blanks.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() or b == 39 else 32 for b in range(256))
#: Words looked at together; longer texts go through in pieces of this size.
CHUNK = 1 << 16


@dataclass(frozen=True)
class Learning:
    """Settings of the learner.

    ``most_rows`` bounds the labelled documents that are learned from; when
    there are more, those with the smallest hashed ids are taken.
    """

    most_rows: int = 20_000
    passes: int = 5
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0


@dataclass(frozen=True)
class Model:
    """``weights`` of the features ``ids``, in order of the ids, and the intercept."""

    ids: np.ndarray
    weights: np.ndarray
    intercept: float


def _word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").translate(PLAIN).split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _grams(words: np.ndarray) -> np.ndarray:
    """Feature ids of single words, neighbouring pairs, and pairs that skip one word; repeats included."""
    first, second, third = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    grams = [words * first, words[:-1] * second + words[1:] * first, words[:-2] * third + words[2:] * first]
    return (np.concatenate(grams) >> np.uint64(64 - SPACE)).astype(np.int32)


def _distinct(ids: np.ndarray) -> np.ndarray:
    ids = np.sort(ids)
    return ids[np.append(True, ids[1:] != ids[:-1])[: len(ids)]]


def features(text: str | None) -> np.ndarray:
    """The distinct feature ids of a whole text."""
    words = _word_hashes(text)
    parts = [_distinct(_grams(words[at : at + CHUNK + 2])) for at in range(0, len(words), CHUNK)]
    return _distinct(np.concatenate(parts)) if parts else np.empty(0, np.int32)


def fit(rows: list[tuple[np.ndarray, int]], how: Learning) -> Model:
    """Learns from pairs of feature ids and label, in the given order."""
    z, n = np.zeros(1 << SPACE), np.zeros(1 << SPACE)
    bias_z = bias_n = 0.0
    for _ in range(how.passes):
        for ids, label in rows:
            zi, ni = z[ids], n[ids]
            root = np.sqrt(ni)
            weights = np.where(
                np.abs(zi) > how.l1, (np.sign(zi) * how.l1 - zi) / ((how.beta + root) / how.alpha + how.l2), 0.0
            )
            bias = -bias_z / ((how.beta + bias_n**0.5) / how.alpha)
            gradient = 1 / (1 + np.exp(-np.clip(weights.sum() + bias, -35, 35))) - label
            square = gradient * gradient
            z[ids] = zi + gradient - (np.sqrt(ni + square) - root) / how.alpha * weights
            n[ids] = ni + square
            bias_z += gradient - ((bias_n + square) ** 0.5 - bias_n**0.5) / how.alpha * bias
            bias_n += square
    ids = np.flatnonzero(np.abs(z) > how.l1)
    weights = (np.sign(z[ids]) * how.l1 - z[ids]) / ((how.beta + np.sqrt(n[ids])) / how.alpha + how.l2)
    return Model(ids, weights, -bias_z / ((how.beta + bias_n**0.5) / how.alpha))


def learn(docs: DataFrame, labels: DataFrame, how: Learning = Learning()) -> Model:
    """Learns from ``labels`` (``doc_id, label``) and the texts of ``docs``.

    Features are made where the texts are; one task learns from at most
    ``most_rows`` lists of feature ids.  Labels that are null, or have no
    document, are left out.  Without any label all scores are 0.5.
    """
    chosen = bounded_sample(labels.where("label is not null").select("doc_id", "label"), "doc_id", how.most_rows)

    @F.pandas_udf("array<int>")
    def feature_ids(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(ids, label) for batch in batches for ids, label in zip(batch["ids"], batch["label"])]
        model = fit(rows, how)
        yield pd.DataFrame({"id": np.append(model.ids, -1), "weight": np.append(model.weights, model.intercept)})

    samples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.col("label").cast("int").alias("label"), feature_ids("text").alias("ids")
    )
    found = (
        samples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id").mapInPandas(train, "id long, weight double")
    ).toPandas()
    if found.empty:
        return Model(np.empty(0, np.int64), np.empty(0), 0.0)
    found = found.sort_values("id")
    return Model(found["id"].to_numpy()[1:], found["weight"].to_numpy()[1:], float(found["weight"].iloc[0]))


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Adds ``column``: the probability, 0 to 1, that the text has label 1.

    Every whole text is scored; null and empty texts get the model's base
    rate.  All columns of ``docs`` stay, but an older ``column`` is replaced.
    """

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << SPACE, np.float32)
        table[model.ids] = model.weights

        def one(text: str | None) -> float:
            words, found = _word_hashes(text), []
            for at in range(0, len(words), CHUNK):
                ids = _grams(words[at : at + CHUNK + 2])
                found.append(ids[table[ids] != 0])
            total = table[_distinct(np.concatenate(found))].sum(dtype=np.float64) if found else 0.0
            return 1 / (1 + np.exp(-np.clip(total + model.intercept, -500, 500)))

        for texts in batches:
            yield texts.map(one, na_action=None).astype(float)

    return docs.withColumn(column, probability("text"))
