"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. In training these come from models
that did not see the row (out-of-fold), so a later model learns to rely on them
only as far as they hold for new texts.

Features are the words of a text and their first letters, present or frequent,
hashed to a fixed number of places. The training rows are a bounded sample; the
scoring reads every text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table
from mortality_panel.session import ship_package

# Label columns in the order of the chain; the last decides.
CATEGORIES = ("quality", "toxic")
# Labelled documents that the chain is trained on, at most about this many.
TRAINING_ROWS = 6000
THRESHOLD = 0.5
FOLDS = 3
PLACES = 1 << 20
FEATURES = 500  # most telling features that each model keeps
LASSO = 3e-4
STEPS = 300
PREFIXES = (5, 7, 64)  # letters of a word that make a feature; 64 stands for whole words
RATES = (0.005, 0.01, 0.02, 0.04)  # shares of a text's words from which a repeated feature is frequent
_BASE = 0x9E3779B97F4A7C15
_TEXT_BLOCK = 1_000_000  # characters handled at once


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature place, each pair once."""
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    letter = _letters()[points]
    start = np.flatnonzero(letter & ~np.r_[False, letter[:-1]])
    end = np.flatnonzero(letter & ~np.r_[letter[1:], False]) + 1
    owner = owner[start]
    # Polynomial hashes of any stretch of letters from one running sum (modulo 2**64).
    sums = np.r_[np.uint64(0), np.cumsum(points * _powers(_BASE, len(points)))]
    shift = _powers(pow(_BASE, -1, 1 << 64), len(points))[start]
    n_words = np.bincount(owner, minlength=len(texts))
    owners, places = [], []
    for k in PREFIXES:
        value = (sums[np.minimum(end, start + k)] - sums[start]) * shift + np.uint64(k)
        place = ((value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)
        pair, count = np.unique(owner * PLACES + place, return_counts=True)
        own, place = pair // PLACES, pair % PLACES
        owners.append(own)
        places.append(place)
        for rate in RATES:
            often = (count > 1) & (count >= rate * n_words[own])
            owners.append(own[often])
            places.append((place[often] * 31 + int(rate * 1000) * 7919) % PLACES)
    both = np.unique(np.concatenate(owners) * PLACES + np.concatenate(places))
    return both // PLACES, both % PLACES


def text_features(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first and last number, and (text number, place) pairs."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size < _TEXT_BLOCK):
            size += len(texts[end] or "")
            end += 1
        owner, place = _features([(t or "").lower() for t in texts[start:end]])
        yield start, end, owner, place
        start = end


@dataclass(frozen=True)
class Model:
    """A logistic model over a few places, plus the earlier categories' log-odds."""

    places: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def log_odds(self, n: int, owner: np.ndarray, place: np.ndarray,
                 earlier: np.ndarray) -> np.ndarray:
        table = np.zeros(PLACES, np.float64)
        table[self.places] = self.weights
        return np.bincount(owner, table[place], minlength=n) + earlier @ self.earlier + self.bias


def _fit(y: np.ndarray, owner: np.ndarray, place: np.ndarray, earlier: np.ndarray) -> Model:
    """Lasso logistic regression on the features that differ most between the classes."""
    n, share = len(y), y.mean() if len(y) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(0, np.int64), np.zeros(0), np.zeros(earlier.shape[1]),
                     -20.0 if share == 0 else 20.0)
    positive = np.bincount(place[y[owner] == 1], minlength=PLACES)
    every = np.bincount(place, minlength=PLACES)
    gap = np.abs(positive - every * share) / np.sqrt(np.maximum(every, 1) * share * (1 - share) + 1)
    chosen = np.sort(np.argsort(-gap, kind="stable")[:FEATURES])
    column = np.full(PLACES, -1)
    column[chosen] = np.arange(len(chosen))
    used = column[place] >= 0
    x = np.zeros((n, len(chosen) + earlier.shape[1]), np.float32)
    x[owner[used], column[place[used]]] = 1
    x[:, len(chosen):] = earlier
    step = np.float32(4 * n / max(1e-6, np.linalg.eigvalsh(x.T @ x)[-1]))
    y32 = y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    bias, t = float(np.log(share / (1 - share))), 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + np.float32(bias), -30, 30))) - y32
        new = ahead - step * (x.T @ error) / n
        new = np.sign(new) * np.maximum(np.abs(new) - np.float32(LASSO) * step, 0)
        bias -= 2 * float(error.mean())
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + np.float32((t - 1) / t_new) * (new - w), new, t_new
    return Model(chosen, w[:len(chosen)].astype(float), w[len(chosen):].astype(float), bias)


def fit_chain(labels: np.ndarray, fold: np.ndarray, owner: np.ndarray,
              place: np.ndarray) -> list[Model]:
    """One model per label column, later ones trained on out-of-fold log-odds of the earlier."""
    chain, n = [], len(labels)
    earlier = np.zeros((n, 0))
    for y in labels.T:
        outside = np.zeros(n)
        for k in range(FOLDS):
            train = fold != k
            number = np.cumsum(train) - 1
            m = train[owner]
            model = _fit(y[train], number[owner[m]], place[m], earlier[train])
            outside[~train] = model.log_odds(n, owner, place, earlier)[~train]
        chain.append(_fit(y, owner, place, earlier))
        earlier = np.column_stack([earlier, np.clip(outside, -10, 10)])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
          rows: int = TRAINING_ROWS) -> list[Model]:
    """Train the chain on about ``rows`` labelled documents, those with the lowest hashes.

    Features are extracted on the executors; the driver gets those of the sample
    only. Labels that are null do not count; a document labelled twice counts once.
    """
    one = labels.select("doc_id", *categories).dropna().groupBy("doc_id") \
        .agg(*[F.max(c).alias(c) for c in categories])
    n = max(1, one.count())
    share = F.xxhash64(F.lit("train"), F.col("doc_id")).bitwiseAND(F.lit((1 << 30) - 1)) \
        / F.lit(float(1 << 30))
    # At most about ``rows`` small rows: safe to send to every executor.
    sample = F.broadcast(one.where(share < rows / n))
    texts = docs.where("text is not null").select("doc_id", "text").join(sample, "doc_id")

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, end, owner, place in text_features(list(frame["text"])):
                cuts = np.searchsorted(owner, np.arange(1, end - start))
                out = frame.iloc[start:end][["doc_id", *categories]].copy()
                out["places"] = [p.astype(np.int32) for p in np.split(place, cuts)]
                yield out

    fields = ", ".join(["doc_id long", *[f"{c} int" for c in categories], "places array<int>"])
    found = texts.select(F.col("doc_id").cast("long"), *[F.col(c).cast("int") for c in categories],
                         "text").mapInPandas(features, fields).dropDuplicates(["doc_id"])
    got = found.toArrow().sort_by("doc_id")
    known = np.column_stack([got[c].to_numpy() for c in categories]).reshape(-1, len(categories))
    places = got["places"].combine_chunks()
    lengths = np.diff(places.offsets.to_numpy())
    return fit_chain((known > 0).astype(float), np.arange(len(known)) % FOLDS,
                     np.repeat(np.arange(len(known)), lengths),
                     places.flatten().to_numpy().astype(np.int64))


def score(docs: DataFrame, chain: list[Model], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Add ``p_<category>`` per category and ``is_toxic`` (the last category) to the documents.

    All columns are kept. A null text, or one without a letter, has probability 0
    in every category.
    """
    new = [f"p_{c}" for c in categories]
    kept = [c for c in docs.columns if c not in (*new, "is_toxic")]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            odds = np.full((len(frame), len(chain)), -np.inf)
            for start, end, owner, place in text_features(list(frame["text"])):
                known = np.bincount(owner, minlength=end - start) > 0
                block = np.zeros((end - start, 0))
                for model in chain:
                    value = model.log_odds(end - start, owner, place, block)
                    block = np.column_stack([block, np.clip(value, -10, 10)])
                odds[start:end][known] = block[known]
            yield frame[kept].assign(**dict(zip(new, 1 / (1 + np.exp(-odds)).T, strict=True)))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    scored = docs.select(*kept).mapInPandas(predict, ", ".join([*fields, *[f"{c} double" for c in new]]))
    return scored.withColumn("is_toxic", F.col(new[-1]) >= THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category probabilities and the toxicity verdict of every document."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    chain = train(docs, read_table(spark, tables_dir, "labels"))
    return score(docs.select("doc_id", "text"), chain).drop("text")
