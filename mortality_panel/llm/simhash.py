"""Group documents whose SimHash fingerprints differ in few bits, by tiled comparison.

Fingerprints are compared with exclusive-or and bit counts, tile against tile. Two
that differ in at most ``RADIUS`` bits agree in whole pieces of their bits, so tiles are
made of fingerprints that share such pieces. Where more share them than a tile holds,
tiles are also kept apart by the number of one-bits: two tiles whose numbers differ by
more than the radius are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mortality_panel.llm.common import read_table, stored
from mortality_panel.llm.near_duplicates import components
from mortality_panel.session import ship_package

WORDS = 3
SEED = 42
RADIUS = 3
TILE = 1024
_BLOCK = 1 << 16  # shingles hashed at a time, so a very long text takes no more memory
_PER_KEY = 64  # fingerprints that may share one set of pieces on average


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's word n-grams as an unsigned 64-bit number, 0 without words.

    Only A-Z are lower-cased. A bit is 1 if it is set in over half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - WORDS + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, _BLOCK):
        spans = zip(starts[k:k + _BLOCK].tolist(), ends[k:k + _BLOCK].tolist(), strict=True)
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") \
            .sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, bits): the fingerprint of every text as a signed number."""
    ship_package(docs.sparkSession)

    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = np.array([fingerprint(t) for t in frame["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": bits})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(make, "doc_id long, bits long")


def piece_masks(n: int) -> list[int]:
    """Masks of which any two fingerprints within the radius agree in at least one.

    The more fingerprints there are, the more bits a mask has, so few share them.
    """
    for agree in range(1, 64 - RADIUS):
        edges = np.linspace(0, 64, RADIUS + agree + 1).astype(int).tolist()
        pieces = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
        masks = [sum(chosen) for chosen in combinations(pieces, agree)]
        if n <= _PER_KEY << min(m.bit_count() for m in masks):
            return [m - (1 << 64) if m >> 63 else m for m in masks]
    raise ValueError(f"too many fingerprints: {n}")


def _tree(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per place that joins what the links a-b join."""
    label = np.arange(n)
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low < high
        if not apart.any():
            joined = np.flatnonzero(label != np.arange(n))
            return label[joined], joined
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def _near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    # Of signed numbers, numpy would count the bits of the absolute value.
    return np.bitwise_count((x ^ y).view(np.uint64)) <= RADIUS


def _links_within(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside each tile; all tiles of a batch advance together, distance by distance."""
    for frame in frames:
        tiles = frame["tile"].to_list()
        sizes = np.array([len(t) for t in tiles], np.int64)
        bits = np.concatenate([*tiles, np.array([], np.int64)]).astype(np.int64)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(bits))  # places up to the tile's end
        a = b = np.array([], np.int64)
        at = np.arange(len(bits))
        for step in range(1, sizes.max(initial=0)):
            at = at[left[at] > step]
            hit = at[_near(bits[at], bits[at + step])]
            a, b = np.r_[a, hit], np.r_[b, hit + step]
            if len(a) > 4 * len(bits):
                a, b = _tree(a, b, len(bits))
        a, b = _tree(a, b, len(bits))
        yield pd.DataFrame({"a": bits[a], "b": bits[b]})


def _links_between(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the two tiles of each row."""
    for frame in frames:
        for one, other in zip(frame["tile"], frame["other"], strict=True):
            near = [np.flatnonzero(_near(other, one[k:k + 1])) for k in range(len(one))]
            a = np.repeat(np.arange(len(one)), [len(n) for n in near])
            a, b = _tree(a, len(one) + np.concatenate(near), len(one) + len(other))
            bits = np.concatenate([one, other])
            yield pd.DataFrame({"a": bits[a], "b": bits[b]})


def links(bits: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all ``bits`` within the radius of one another.

    Inside a comparison of tiles every link is found, and as many are returned as
    keep its fingerprints connected.
    """
    ship_package(bits.sparkSession)
    distinct = stored(bits.select("bits").distinct(), "fingerprints")
    masks = F.array(*[F.struct(F.lit(k).alias("number"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
                      for k, m in enumerate(piece_masks(distinct.count()))])
    key = ["number", "shared"]
    keyed = distinct.select("bits", F.inline(masks))
    # Only what shares its pieces with more than a tile holds is divided further.
    crowded = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE) \
        .select(*key, F.ceil(F.col("n") / TILE).alias("parts"))
    divided = keyed.join(crowded, key, "left") \
        .withColumn("ones", F.when(F.col("parts").isNotNull(), F.bit_count("bits")).otherwise(0)) \
        .withColumn("part", F.coalesce(F.pmod(F.xxhash64("bits"), "parts"), F.lit(0)))
    tiles = stored(divided.groupBy(*key, "ones", "part").agg(
        F.collect_list("bits").alias("tile"), F.first("parts").isNotNull().alias("crowded"))
        .where("crowded or size(tile) > 1"), "tiles")
    within = tiles.select("tile").mapInPandas(_links_within, "a long, b long")
    one, other = tiles.where("crowded").alias("one"), tiles.where("crowded").alias("other")
    order = F.struct("one.ones", "one.part") < F.struct("other.ones", "other.part")
    near = F.col("other.ones") - F.col("one.ones") <= RADIUS
    pairs = one.join(other, (F.col("one.number") == F.col("other.number"))
                     & (F.col("one.shared") == F.col("other.shared")) & order & near)
    between = pairs.select("one.tile", F.col("other.tile").alias("other")) \
        .mapInPandas(_links_between, "a long, b long")
    return within.union(between)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): its ``fingerprint`` in hexadecimal and its ``component_id``,
    the smallest doc_id that links of at most ``RADIUS`` different bits reach.

    Texts without words, null ones too, have fingerprint 0 and are linked like others.
    Repeated rows stay. ``component_id`` is null where no text of the group has a doc_id.
    """
    prints = stored(fingerprints(docs), "document-fingerprints")
    grouped = components(stored(links(prints), "fingerprint-links")).withColumnRenamed("node", "bits")
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")) \
        .join(grouped, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    ids = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    per_print = firsts.join(ids, "component").select("bits", "component_id")
    return prints.join(per_print, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
