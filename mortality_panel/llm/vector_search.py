"""Exact search for the largest inner products, in buckets of equally long vectors.

Vectors are sorted by length into buckets. A query's k-th best score so far, over
its own length and the bucket's greatest, is the cosine that a vector of the
bucket must reach. Above 1 the bucket is skipped: query blocks are not even sent to
buckets too short for all their queries. Where it is high, only the
bucket's longest vectors can reach it (length pruning); otherwise products over
the leading coordinates plus a bound on the rest decide which vectors remain
(coordinate pruning). What remains is multiplied out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.llm.common import copied_if_small, read_table, stored
from mortality_panel.session import ship_package

TOP = 20
SCALE = 64
QUERY_STEP = 20
BUCKET_ROWS = 4096
QUERY_ROWS = 1024
MOST_PARTS = 1000  # tasks of the first pass
HIGH_COSINE = 0.9
REST = 0.3  # part of the threshold that the coordinates left out may add
BLOCK = "block long, dims int, n int, longest double, ids binary, vectors binary"
HITS = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows of (vec_id, embedding) as whole numbers ``floor(scale * x)``, with their length.

    Vectors that are null, or hold a null or a value that is not finite, are
    left out, as are rows without vec_id.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v)
                     & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id is not null and embedding is not null").where(sound) \
        .select(F.col("vec_id").cast("long"), whole.alias("v"))
    return rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, b: a + b * b)))


def _blocks(rows: DataFrame, order: list, size: int) -> DataFrame:
    """Pack sorted rows into blocks of at most ``size`` vectors of equal dimension."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            dims = frame["v"].map(len)
            for d, own in frame.groupby(dims, sort=True):
                for k in range(0, len(own), size):
                    part = own.iloc[k:k + size]
                    ids = part["vec_id"].to_numpy(np.int64)
                    matrix = np.stack(part["v"].to_list()).astype("<f8").reshape(len(part), d)
                    yield pd.DataFrame({"block": [int(ids[0])], "dims": [d], "n": [len(part)],
                                        "longest": [part["norm"].max()], "ids": [ids.tobytes()],
                                        "vectors": [matrix.tobytes()]})

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, BLOCK)


def _scores(q: np.ndarray, v: np.ndarray, largest: float) -> np.ndarray:
    """Exact products of paired rows; beyond the range of a long they stop at its ends."""
    if largest < 2 ** 53:
        return np.einsum("ij,ij->i", q, v).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.array([max(ends.min, min(ends.max, sum(int(a) * int(b) for a, b in zip(x, y, strict=True))))
                     for x, y in zip(q, v, strict=True)], np.int64)


def search_bucket(q_ids: np.ndarray, q: np.ndarray, least: np.ndarray, last: np.ndarray,
                  ids: np.ndarray, v: np.ndarray, top: int) -> pd.DataFrame:
    """The best ``top`` of a bucket for each query, leaving out scores below ``least``.

    A score equal to ``least`` only counts for ids up to ``last``, the one that has it so far.
    """
    norms, q_norms = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
    longest = norms.max(initial=0.0)
    most = float(q_norms.max(initial=0.0) * longest)
    slack = 1e-9 * most + 1e-6
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(q_norms * longest > 0, least / (q_norms * longest), np.sign(least))
    found_q, found_v = [], []
    by_length = np.flatnonzero((cosine > HIGH_COSINE) & (cosine <= 1 + 1e-9))
    for k in by_length:
        reach = np.flatnonzero(norms * q_norms[k] >= least[k] - slack)
        found_q.append(np.full(len(reach), k))
        found_v.append(reach)
    rest = np.flatnonzero(cosine <= HIGH_COSINE)
    if len(rest):
        # Leave out as many trailing coordinates as the thresholds allow.
        tail_v = np.sqrt(np.cumsum(v[:, ::-1] ** 2, axis=1)[:, ::-1])
        tail_q = np.sqrt(np.cumsum(q[rest][:, ::-1] ** 2, axis=1)[:, ::-1])
        bound = np.median(tail_q, axis=0) * np.median(tail_v, axis=0)
        small = np.flatnonzero(bound <= REST * max(0.0, float(np.median(least[rest]))))
        head = int(small[0]) if len(small) else v.shape[1]
        product = q[rest][:, :head] @ v[:, :head].T
        if head < v.shape[1]:
            product += tail_q[:, head, None] * tail_v[None, :, head]
        a, b = np.nonzero(product >= least[rest][:, None] - slack)
        found_q.append(rest[a])
        found_v.append(b)
    a = np.concatenate(found_q) if found_q else np.zeros(0, np.int64)
    b = np.concatenate(found_v) if found_v else np.zeros(0, np.int64)
    other = q_ids[a] != ids[b]
    a, b = a[other], b[other]
    scores = np.concatenate([np.zeros(0, np.int64)] + [
        _scores(q[a[k:k + 100_000]], v[b[k:k + 100_000]], most) for k in range(0, len(a), 100_000)])
    # Where products exceed what a float holds exactly, equal ones can't be told apart here.
    good = (scores > least[a]) | ((scores == least[a]) & ((ids[b] <= last[a]) | (most >= 2 ** 53)))
    a, b, scores = a[good], b[good], scores[good]
    order = np.lexsort((ids[b], -scores, a))
    a, b, scores = a[order], b[order], scores[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    best = place < top
    return pd.DataFrame({"query_id": q_ids[a[best]], "vec_id": ids[b[best]], "score": scores[best]})


def _pairs(queries: DataFrame, buckets: DataFrame, top: int) -> DataFrame:
    """Search every bucket for every query block that is joined to it."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                q = np.frombuffer(r.q_vectors, "<f8").reshape(r.q_n, r.dims)
                v = np.frombuffer(r.vectors, "<f8").reshape(r.n, r.dims)
                least = np.frombuffer(r.least, "<f8") if r.least else np.full(r.q_n, -np.inf)
                last = np.frombuffer(r.last, "<i8") if r.last else np.zeros(r.q_n, np.int64)
                yield search_bucket(np.frombuffer(r.q_ids, "<i8"), q, least, last,
                                    np.frombuffer(r.ids, "<i8"), v, top)

    return queries.join(buckets, ["dims", "band", "slice"]).select(
        "dims", "q_n", "q_ids", "q_vectors", "least", "last", "n", "ids", "vectors").mapInPandas(search, HITS)


def _best(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the largest inner product for every query.

    Both tables hold (vec_id, embedding). Ties go to the smaller vec_id; rows
    that have the query's own vec_id are never results, and a vec_id given as a
    query several times is searched once. Only vectors of a query's dimension
    are compared with it. Queries travel in blocks, so no single row is ever
    paired with all others.
    """
    rows = stored(whole_vectors(vectors), "vectors")
    buckets = stored(_blocks(rows, [F.col("norm").desc(), F.col("vec_id")], BUCKET_ROWS), "buckets")
    asked = whole_vectors(queries).dropDuplicates(["vec_id"])
    blocks = _blocks(asked, [F.col("vec_id")], QUERY_ROWS).select(
        "dims", F.col("block").alias("q_block"), F.col("n").alias("q_n"), F.col("ids").alias("q_ids"),
        F.col("vectors").alias("q_vectors"))
    blocks = stored(blocks, "queries")
    # A first threshold from the bucket of the longest vectors of each dimension. That bucket
    # is copied, so that the query blocks meet it in many tasks.
    parts = max(1, min(blocks.count(), MOST_PARTS))
    longest = buckets.groupBy("dims").agg(F.max_by(F.struct("n", "ids", "vectors"), "longest")
                                          .alias("b")).select("dims", "b.*")
    none, first_band = F.lit(None).cast("binary"), F.lit(0).alias("band")
    first = _best(_pairs(
        blocks.select("*", first_band, F.pmod(F.xxhash64("q_block"), F.lit(parts)).cast("int").alias("slice"),
                      none.alias("least"), none.alias("last")),
        longest.select("*", first_band, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("slice")),
        top), top)
    known = first.where(F.col("rank") == top).select("query_id", F.col("score").alias("least"),
                                                     F.col("vec_id").alias("last"))

    def thresholds(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                ids = np.frombuffer(r.q_ids, "<i8")
                place = {i: k for k, i in enumerate(ids.tolist())}
                at = [place[i] for i in r.found]
                least, last = np.full(len(ids), -np.inf), np.zeros(len(ids), "<i8")
                least[at], last[at] = r.scores, r.lasts
                length = np.linalg.norm(np.frombuffer(r.q_vectors, "<f8").reshape(len(ids), -1), axis=1)
                # The length that a vector needs for the least demanding query of the block.
                need = np.divide(least, length, out=np.zeros(len(ids)), where=(length > 0) & (least > 0))
                yield pd.DataFrame({"q_block": [r.q_block], "dims": [r.dims], "least": [least.tobytes()],
                                    "last": [last.tobytes()], "need": [need.min() * (1 - 1e-9)]})

    members = whole_ids(blocks).join(known, "query_id").groupBy("q_block", "dims").agg(
        F.collect_list(F.struct("query_id", "least", "last")).alias("k"))
    least = blocks.join(members, ["q_block", "dims"]).select(
        "q_block", "dims", "q_ids", "q_vectors", F.col("k.query_id").alias("found"),
        F.col("k.least").alias("scores"), F.col("k.last").alias("lasts")) \
        .mapInPandas(thresholds, "q_block long, dims int, least binary, last binary, need double")
    # Buckets lie in bands of similar length, in as many slices as the band has buckets. A query
    # block goes to all slices of the bands that are long enough for one of its queries.
    banded = buckets.withColumn("band", length_band(F.col("longest")))
    bands = copied_if_small(banded.groupBy("dims", "band").agg(F.count(F.lit(1)).cast("int").alias("slices")),
                            "bands")
    ready = blocks.join(least, ["q_block", "dims"], "left").join(bands, "dims") \
        .where(F.col("band") >= length_band(F.coalesce("need", F.lit(0.0)))) \
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    numbered = banded.join(bands, ["dims", "band"]).withColumn(
        "slice", F.pmod(F.xxhash64("block", "longest"), F.col("slices")).cast("int"))
    return _best(_pairs(ready, numbered, top), top).select("query_id", "rank", "vec_id", "score")


def length_band(length: Column) -> Column:
    """A whole number that never falls as the length grows, sixteen to a doubling."""
    return F.floor(F.log2(length + 1) * 16).cast("int")


def whole_ids(blocks: DataFrame) -> DataFrame:
    """One row per query of the blocks."""
    def ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                yield pd.DataFrame({"query_id": np.frombuffer(r.q_ids, "<i8")}) \
                    .assign(q_block=r.q_block, dims=r.dims)

    return blocks.select("q_block", "dims", "q_ids").mapInPandas(ids, "query_id long, q_block long, dims int")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every twentieth vector among all others."""
    ship_package(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
