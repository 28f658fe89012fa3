"""Remove passages that repeat across documents, by sliding sentence spans.

Every run of several consecutive sentences, or of many words, is hashed. A run that
occurs more than once stays where it is first, in the document with the smallest
doc_id; in all other places it is removed.

Longer sentences are cut into units at places that depend only on the words nearby,
so two copies of a passage are cut alike whatever precedes them in their sentence,
and every passage of more than 50 words holds a whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import free_name, read_table
from mortality_panel.session import ship_package

PASSAGE = 51  # words of the shortest passage that is always found
RUN = 4  # sentences of a run
WINDOW = 10  # among so many words of a sentence, the one with the least hash begins a unit
# Words of a run of fewer sentences. The first and the last window of a passage have
# a cut that all its copies share, as have all places between these two.
RUN_WORDS = PASSAGE - 2 * WINDOW + 1
# A sentence ends with one of these before white space, or at a line break.
_STOPS = [ord(c) for c in ".!?…。"]
_SPACE = np.array([chr(c).isspace() for c in range(0x3002)])
_TEXT_BLOCK = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of every stretch values[first:end]."""
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(values + np.uint64(1)) * _powers(_BASE, len(values)))]
    return _mixed((sums[end] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)[first])


def _runs(cuts: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end unit of the shortest run from each cut and of the shortest up to each."""
    here, n = np.arange(len(cuts)), len(cuts)
    end = np.minimum(np.searchsorted(cuts, cuts + RUN_WORDS), np.searchsorted(sentence, sentence + RUN))
    first = np.maximum(np.searchsorted(cuts, cuts - RUN_WORDS, "right"),
                       np.searchsorted(sentence, sentence - RUN, "right")) - 1
    begun, ended = end < n, first >= 0
    return np.divmod(np.unique(np.r_[here[begun] * n + end[begun], first[ended] * n + here[ended]]), n)


def _layout(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: where its units begin, and first unit, end unit and hash of its runs."""
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < _TEXT_BLOCK):
            size += len(texts[stop]) + 1
            stop += 1
        # The line break after each text ends its last sentence.
        points = np.frombuffer("".join([t + "\n" for t in texts[start:stop]])
                               .encode("utf-32-le", "surrogatepass"), np.uint32)
        gap = _SPACE[np.minimum(points, len(_SPACE) - 1)]
        first = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
        end = np.flatnonzero(~gap & np.r_[gap[1:], True]) + 1
        words = _hashes(points.astype(np.uint64), first, end)
        line = np.cumsum(points == 10)[first]
        begins = np.r_[True, np.isin(points[end[:-1] - 1], _STOPS) | (line[1:] > line[:-1])][:len(first)]
        sentence = np.cumsum(begins)
        if len(words) >= WINDOW:
            # The last of equal hashes counts, so a choice depends on its window only.
            windows = np.lib.stride_tricks.sliding_window_view(words, WINDOW)[:, ::-1]
            least = np.arange(WINDOW - 1, len(words)) - windows.argmin(axis=1)
            begins[least[sentence[WINDOW - 1:] == sentence[:1 - WINDOW]]] = True
        cuts = np.flatnonzero(begins)
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts[start:stop]])
        unit = np.searchsorted(first[cuts], offsets)
        ends = np.r_[cuts, len(words)]
        a, b = _runs(ends, np.r_[sentence[cuts], sentence[-1:].sum() + 1])
        text = np.searchsorted(unit, a, "right")
        inside = b <= unit[np.minimum(text, len(unit) - 1)]
        a, b = a[inside], b[inside]
        hashes = _hashes(words, ends[a], ends[b]).view(np.int64)
        run = np.searchsorted(a, unit)
        for k in range(stop - start):
            own = slice(run[k], run[k + 1])
            yield first[cuts[unit[k]:unit[k + 1]]] - offsets[k], a[own] - unit[k], b[own] - unit[k], hashes[own]
        start = stop


def _cut(text: str, begins: np.ndarray) -> list[str]:
    places = [0, *begins[1:].tolist(), len(text)]
    return [text[a:b] for a, b in zip(places, places[1:], strict=False)]


def units(text: str) -> list[str]:
    """Cut a text into units; joined, they give the text again."""
    return _cut(text, next(_layout([text]))[0])


def _version(text: str | None) -> int:
    return crc32((text or "").encode("utf-8", "surrogatepass")) - (1 << 31)


def spans(docs: DataFrame, again: bool = False) -> DataFrame:
    """Hash, document and number of the runs that are new in their document.

    With ``again``, those that the document had before instead.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start:start + 1000]
                runs = [hashes for *_, hashes in _layout([t or "" for t in part["text"]])]
                places = []
                for r in runs:
                    chosen = np.full(len(r), again)
                    chosen[np.unique(r, return_index=True)[1]] = not again
                    places.append(np.flatnonzero(chosen))
                sizes = [len(p) for p in places]
                if any(sizes):
                    yield pd.DataFrame({
                        "span": np.concatenate([r[p] for r, p in zip(runs, places, strict=True)]),
                        "doc_id": part["doc_id"].repeat(sizes),
                        "version": np.repeat([_version(t) for t in part["text"]], sizes),
                        "place": np.concatenate(places)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "span long, doc_id long, version int, place int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return the documents without repeated passages, and ``n_removed`` units.

    All columns are kept; ``text`` is shortened. Null and short texts stay as
    they are. Rows that share a doc_id never remove each other's text, and rows
    without one come last in the order.
    """
    # Cutting the texts again takes less than keeping all runs.
    found = spans(docs)
    last = F.lit((1 << 63) - 1)
    rank = F.coalesce(F.col("doc_id"), last)
    firsts = found.groupBy("span").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("times")) \
        .where("times > 1").select("span", "first")
    # Both sides are shuffled by span only, so Spark can split a very common one.
    later = found.join(firsts, "span").where(rank > F.col("first"))
    own_id, own_version, own_places = (free_name(docs, n) for n in ("_doc", "_version", "_places"))
    places = later.select("doc_id", "version", "place") \
        .union(spans(docs, again=True).select("doc_id", "version", "place")) \
        .groupBy(F.col("doc_id").alias(own_id), F.col("version").alias(own_version)) \
        .agg(F.collect_set("place").alias(own_places))
    version = (F.crc32(F.coalesce(F.col("text"), F.lit(""))) - (1 << 31)).cast("int")
    marked = docs.join(places, F.col("doc_id").cast("long").eqNullSafe(F.col(own_id))
                       & (version == F.col(own_version)), "left").drop(own_id, own_version)
    kept = [c for c in docs.columns if c != "n_removed"]

    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, removed = list(frame["text"]), np.zeros(len(frame), np.int64)
            for k, places in enumerate(frame[own_places]):
                if places is None or not len(places):
                    continue
                begins, first, end, _ = next(_layout([texts[k]]))
                own = _cut(texts[k], begins)
                steps = np.zeros(len(own) + 1, np.int64)
                np.add.at(steps, first[places], 1)
                np.add.at(steps, end[places], -1)
                gone = np.cumsum(steps[:-1]) > 0
                texts[k] = "".join(u for u, g in zip(own, gone, strict=True) if not g).rstrip()
                removed[k] = gone.sum()
            yield frame[kept].assign(text=texts, n_removed=removed)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return marked.select(*kept, own_places).mapInPandas(
        shorten, ", ".join([*fields, "n_removed long"]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document has."""
    ship_package(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))
