"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1 that follows from its code point.
A three-letter sequence is bound into one vector: the product of its letters'
vectors, each rotated by its place. A text bundles (adds) the vectors of all its
sequences, a language bundles its training texts, and a text gets the language
whose bundle has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import copied_if_small, read_table
from mortality_panel.session import ship_package

DIMENSIONS = 1024
UNKNOWN = "und"
# Labelled texts that the profiles are learned from, at most about this many per language.
TRAINING_TEXTS = 2000
_TEXT_BLOCK = 2_000_000  # characters handled at once
_SEQUENCE_BLOCK = 4096  # sequence vectors held at once
_SCALE = 1 << 20


@lru_cache(maxsize=20_000)
def letter_vector(letter: int) -> np.ndarray:
    bits = np.random.Generator(np.random.PCG64(letter)).integers(0, 2, DIMENSIONS, dtype=np.int8)
    return (2 * bits - 1).astype(np.float32)


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters in use (0 is the gap between words), and each sequence's text and code."""
    joined = "\n\n\n".join(texts) + "\n\n\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 3 for t in texts])
    points = np.where(_letter_table()[points], points, 0)
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 0) | (points[:-1] != 0) | (owner[1:] != owner[:-1])
    points, owner = points[keep], owner[keep]
    used = np.zeros(0x110000, bool)
    used[points] = used[0] = True
    letters = np.flatnonzero(used)
    place = np.zeros(0x110000, np.int64)
    place[letters] = np.arange(len(letters))
    p, n = place[points], len(letters)
    codes = (p[:-2] * n + p[1:-1]) * n + p[2:]
    inside = (owner[:-2] == owner[2:]) & (codes > 0)
    return letters, owner[:-2][inside], codes[inside]


def _bundle(texts: list[str]) -> np.ndarray:
    letters, owner, codes = _sequences(texts)
    n = len(letters)
    if n ** 3 <= 1 << 24:
        seen = np.zeros(n ** 3, bool)
        seen[codes] = True
        kinds = np.flatnonzero(seen)
        number = np.zeros(n ** 3, np.int64)
        number[kinds] = np.arange(len(kinds))
        kind = number[codes]
    else:
        kinds, kind = np.unique(codes, return_inverse=True)
    table = np.stack([np.ones(DIMENSIONS, np.float32) if c == 0 else letter_vector(int(c))
                      for c in letters])
    first, second = np.roll(table, 2, axis=1), np.roll(table, 1, axis=1)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    order = np.argsort(kind // _SEQUENCE_BLOCK, kind="stable") if len(kinds) > _SEQUENCE_BLOCK \
        else slice(None)
    owner, kind = owner[order], kind[order]
    for start in range(0, len(kinds), _SEQUENCE_BLOCK):
        own = kinds[start:start + _SEQUENCE_BLOCK]
        bound = first[own // (n * n)] * second[own // n % n] * table[own % n]
        a, b = np.searchsorted(kind // _SEQUENCE_BLOCK, [start // _SEQUENCE_BLOCK,
                                                         start // _SEQUENCE_BLOCK + 1])
        counts = np.bincount(owner[a:b] * len(own) + kind[a:b] - start,
                             minlength=len(texts) * len(own))
        out += counts.reshape(len(texts), len(own)).astype(np.float32) @ bound
    return out


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The unit vector of every text; zeros where a text is null or has no letter."""
    lowered = [(t or "").lower() for t in texts]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    start = 0
    while start < len(lowered):
        end, size = start, 0
        while end < len(lowered) and end - start < 500 and (end == start or size < _TEXT_BLOCK):
            size += len(lowered[end])
            end += 1
        out[start:end] = _bundle(lowered[start:end])
        start = end
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, length, out=np.zeros_like(out), where=length > 0)


def learn_profiles(labelled: DataFrame, per_language: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Learn one unit profile per language from rows of (doc_id, text, lang).

    Each language is learned from about ``per_language`` texts, those with the
    lowest hashes of doc_id; languages with fewer give all. The counts, one row per
    language, go to the texts, so each text is read and bundled where it lies. What
    reaches the driver is one vector per language. Sums are of whole numbers, so
    they do not depend on the order of tasks.
    """
    known = labelled.where("lang is not null and text is not null")
    counts = copied_if_small(known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")), "languages")
    share = F.xxhash64(F.lit("train"), F.col("doc_id")).bitwiseAND(F.lit((1 << 30) - 1)) \
        / F.lit(float(1 << 30))
    sample = known.join(counts, "lang").where(share * F.col("n") < per_language)

    def bundles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            vectors = np.rint(text_vectors(list(frame["text"])) * _SCALE).astype(np.int64)
            for lang, rows in frame.groupby("lang").indices.items():
                total[lang] = total.get(lang, 0) + vectors[rows].sum(axis=0)
        if total:
            yield pd.DataFrame({"lang": list(total), "total": [v.tolist() for v in total.values()]})

    parts = sample.select("text", "lang").mapInPandas(bundles, "lang string, total array<long>")
    summed = parts.select("lang", F.posexplode("total")).groupBy("lang", "pos") \
        .agg(F.sum("col").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))
                                      .alias("v")).select("lang", F.col("v.value").alias("v"))
    profiles = {r["lang"]: np.array(r["v"], np.float64) for r in rows.collect()}
    return {k: (v / np.linalg.norm(v)).astype(np.float32)
            for k, v in sorted(profiles.items()) if v.any()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to rows of (doc_id, text, ...).

    A null text, or one without any letter, gets ``und`` and 0. Equal cosines
    go to the language first in alphabetical order. Other columns are kept, the
    text is not.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    matrix = np.stack(list(profiles.values())) if profiles else np.zeros((0, DIMENSIONS),
                                                                        np.float32)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = text_vectors(list(frame["text"]))
            cosines = vectors @ matrix.T if len(matrix) else np.zeros((len(frame), 1), np.float32)
            known = vectors.any(axis=1) & (len(matrix) > 0)
            out = frame[kept].copy()
            out["lang_pred"] = names[np.where(known, cosines.argmax(axis=1), len(names) - 1)]
            out["score"] = np.where(known, cosines.max(axis=1), 0).clip(0, 1).astype(float)
            yield out

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.select(*kept, "text").mapInPandas(
        predict, ", ".join([*fields, "lang_pred string", "score double"]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the rest of the labels."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"),
                    profiles).select("doc_id", "held_out", "lang_pred", "score")
