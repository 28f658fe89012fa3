"""Join documents whose word n-grams overlap, with a token-group matrix.

Documents that share most of their n-grams are put into groups. A row of the
token-group matrix holds, for one group, how many n-grams of each hashed column
its members have at most, so the overlap of any two members of two groups cannot
exceed the sum of the smaller entries. Only pairs of groups whose bound reaches
the threshold are opened, and their documents are compared n-gram by n-gram.

Groups to compare are those that meet in a bucket of equal minimum hashes. Two
documents at the threshold of 0.8 meet nowhere with a probability below one in a
billion; the links themselves are always counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table, stored
from mortality_panel.session import ship_package

WORDS = 5
PERCENT = 80
BANDS, ROWS = 40, 4
# Rounds that compare documents with one centre per bucket before groups are compared.
CENTER_ROUNDS = 3
COLUMNS = 256  # a power of two
TILE = 128  # members of a large group that are compared at a time
_TEXT_BLOCK = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_KEYS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, (2, BANDS * ROWS), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted hashes of every text's distinct word n-grams.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size < _TEXT_BLOCK):
            size += len(texts[end] or "")
            end += 1
        # One space between words, so an n-gram is a stretch of the joined text.
        joined = "\x00".join([(t or "").translate(_LOWER).replace("\x00", "\x01")
                              for t in texts[start:end]]) + "\x00"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        gap = (points == 32) | ((points >= 9) & (points <= 13)) | (points == 0)
        keep = ~gap | np.r_[True, ~gap[:-1]] | (points == 0)
        points, gap = np.where(gap & (points != 0), 32, points)[keep], gap[keep]
        sums = np.r_[np.uint64(0), np.cumsum(_mixed(points.astype(np.uint64) + np.uint64(1))
                                             * _powers(_BASE, len(points)))]
        shift = _powers(pow(_BASE, -1, 1 << 64), len(points))
        first = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
        last = np.flatnonzero(~gap & np.r_[gap[1:], True]) + 1
        cuts = np.searchsorted(first, np.flatnonzero(points == 0))
        a = 0
        for b in cuts:
            n = max(1, b - a - words + 1) if b > a else 0
            begin, stop = first[a:a + n], last[min(a + words, b) - 1:b] if n else last[:0]
            yield np.unique(_mixed((sums[stop] - sums[begin]) * shift[begin]))
            a = b
        start = end


def _sketch(own: np.ndarray) -> tuple[int, list[int], list[int]]:
    """Hash of the whole set, its bucket keys, and its n-grams per column."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for k in range(0, len(own), 4096):
        values = (own[k:k + 4096, None] ^ _KEYS[0]) * (_KEYS[1] | np.uint64(1))
        least = np.minimum(least, values.min(axis=0))
    key = np.arange(BANDS, dtype=np.uint64)
    for part in least.reshape(BANDS, ROWS).T:
        key = _mixed(key * np.uint64(_BASE) + part)
    return (int(_mixed(own).sum().view(np.int64)), key.view(np.int64),
            np.bincount((own >> np.uint64(65 - COLUMNS.bit_length())).astype(np.int64), minlength=COLUMNS).astype(np.int32))


def row_key() -> Column:
    """Tells rows of (doc_id, text) apart; only exact copies of a row share it."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def sketches(docs: DataFrame) -> DataFrame:
    """Size, hash, bucket keys and column counts of every document's set."""
    def make(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = list(shingle_sets(list(frame["text"])))
            same, keys, columns = zip(*map(_sketch, sets), strict=True) if sets else ((), (), ())
            yield pd.DataFrame({"node": frame["node"], "doc_id": frame["doc_id"],
                                "n": [len(s) for s in sets],
                                "same": same, "keys": keys, "columns": columns})

    return docs.select(row_key().alias("node"), F.col("doc_id").cast("long"), "text").mapInPandas(
        make, "node long, doc_id long, n long, same long, keys array<long>, columns array<int>")


def _linked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose sets overlap by at least ``PERCENT`` of their union.

    The sets are compared where they are joined, so no batch of them has to fit a
    Python worker.
    """
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("own").alias("x")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("own").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where((100 + PERCENT) * shared >= PERCENT * (F.size("x") + F.size("y"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: rows of (node, component).

    Every round takes the smallest label among an id's neighbours and then that
    label's own label, so paths halve. Each round is stored, which keeps the plan
    short and lost executors cheap.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["node"]).groupBy("a") \
            .agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]) \
            .select("node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("next"))
        new = stored(lower.join(jump, "to").select("node", "old", F.least("to", "next")
                                                   .alias("component")), "labels")
        labels = new.select("node", "component")
        if new.where("component != old").isEmpty():
            return labels


def _overlap(x: Column, y: Column) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)


def _group_rows(heads: DataFrame) -> DataFrame:
    """The token-group matrix: per component its smallest set and largest column counts.

    Members are first merged where they lie, so a component of any size reaches its
    last task as one row per batch.
    """
    kind = "component long, least long, columns array<int>"

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("component")
        ids, first = np.unique(frame["component"].to_numpy(), return_index=True)
        matrix = np.stack(frame["columns"].to_list())
        return pd.DataFrame({"component": ids, "least": np.minimum.reduceat(frame["least"].to_numpy(), first),
                             "columns": list(np.maximum.reduceat(matrix, first))})

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield merge(frame)

    return heads.select("component", "least", "columns").mapInPandas(merged, kind) \
        .groupBy("component").applyInPandas(merge, kind)


def _qualifying(groups: DataFrame) -> DataFrame:
    """Pairs of groups in a bucket whose bound reaches the threshold.

    Two groups of one document each may meet in many buckets; their pair is given in the
    first of these only. ``keys`` holds such a document's buckets, and is null for others.
    """
    def bound(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("component")
        ids, least = frame["component"].to_numpy(), frame["least"].to_numpy()
        matrix = np.stack(frame["columns"].to_list()).astype(np.int32)
        alone = frame["keys"].notna().to_numpy()
        keys = np.zeros((len(frame), BANDS), np.int64)
        if alone.any():
            keys[alone] = np.stack(frame["keys"][alone].to_list())
        bucket = frame["key"].iloc[0]
        a, b = [], []
        for k in range(len(frame) - 1):
            most = np.minimum(matrix[k], matrix[k + 1:]).sum(axis=1, dtype=np.int64)
            # shared >= p * union means shared * (100 + p) >= p * (sum of both sizes)
            hit = np.flatnonzero((100 + PERCENT) * most >= PERCENT * (least[k] + least[k + 1:]))
            if alone[k]:
                first = (keys[k] == keys[k + 1 + hit]).argmax(axis=1)
                hit = hit[~alone[k + 1 + hit] | (keys[k, first] == bucket)]
            a.append(np.full(len(hit), ids[k]))
            b.append(ids[k + 1:][hit])
        return pd.DataFrame({"first": np.concatenate(a), "second": np.concatenate(b)})

    return groups.groupBy("key").applyInPandas(bound, "first long, second long").distinct()


def _tile_links(frame: pd.DataFrame) -> pd.DataFrame:
    """Links between the asking documents and the members of one tile, one per group at most."""
    asks = frame["asks"].to_numpy()
    asking, members = frame[asks], frame[~asks]
    sizes, columns = members["n"].to_numpy(), np.stack(members["columns"].to_list() or [np.zeros(COLUMNS, int)])
    own, nodes = members["own"].to_list(), members["node"].to_numpy()
    links, done = [], set()
    for group, node, n, counts, mine in asking[["component", "node", "n", "columns", "own"]].itertuples(index=False):
        if group in done or not len(members):
            continue
        most = np.minimum(columns, counts).sum(axis=1)
        likely = np.flatnonzero((100 + PERCENT) * most >= PERCENT * (sizes + n))
        for k in likely[np.argsort(-most[likely])]:
            shared = len(np.intersect1d(mine, own[k], assume_unique=True))
            if (100 + PERCENT) * shared >= PERCENT * (n + sizes[k]):
                links.append((node, nodes[k]))
                done.add(group)
                break
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _opened_tiles(pairs: DataFrame, side: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between large groups and others, found tile by tile.

    Members of ``large`` and the documents of the groups that may match it are dealt into
    tiles, and every two tiles meet once. One link joins two groups, so a document that is
    close to thousands of copies costs one row per tile and gives one link.
    """
    docs = side.join(sets, "node")
    asking = pairs.join(docs.withColumnRenamed("component", "small"), "small") \
        .withColumnRenamed("small", "component")
    members = pairs.select("large").distinct().join(docs.withColumnRenamed("component", "large"), "large") \
        .withColumn("component", F.col("large"))
    tiles = F.ceil(F.count(F.lit(1)) / TILE)
    dealt = asking.groupBy("large").agg(tiles.alias("rows")) \
        .join(members.groupBy("large").agg(tiles.alias("cols")), "large")
    columns = ["large", "component", "node", "n", "columns", "own"]

    def placed(documents: DataFrame, mine: str, other: str, asks: bool) -> DataFrame:
        return documents.select(*columns).join(dealt, "large") \
            .withColumn(f"{mine}_at", F.pmod(F.xxhash64("node"), F.col(mine))) \
            .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))) \
            .select(*columns, "rows_at", "cols_at", F.lit(asks).alias("asks"))

    return placed(asking, "rows", "cols", True).union(placed(members, "cols", "rows", False)) \
        .groupBy("large", "rows_at", "cols_at").applyInPandas(_tile_links, "a long, b long")


def row_groups(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): its ``node``, doc_id, ``n_shingles`` and ``component``.

    A node is a row's key, so texts that share a doc_id are linked each on its own;
    the component is the smallest node reachable by links. Documents with equal sets
    are represented by one of them, so a large group of copies costs one comparison.
    A document without words is linked with nothing.
    """
    found = stored(sketches(docs), "sketches")
    equal = found.where("n > 0").groupBy("same", "n").agg(F.min("node").alias("member"))
    member = equal.select("same", "n", "member")
    heads = stored(found.where("n > 0").join(member, ["same", "n"]).where("node = member")
                   .select("node", "n", "keys", "columns").dropDuplicates(["node"]), "set-heads")
    keyed = heads.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")) \
        .where("x < y").select("key")
    met = stored(keyed.join(shared, "key"), "buckets")

    # The sets of documents that meet another one, computed once for both rounds.
    own = met.select("node").distinct()

    def exact(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"node": frame["node"],
                                "own": [s.view(np.int64) for s in shingle_sets(list(frame["text"]))]})

    sets = stored(docs.select(row_key().alias("node"), "text").join(own, "node")
                  .mapInPandas(exact, "node long, own array<long>").dropDuplicates(["node"]), "sets")

    # Each document is compared with the centre that it meets most often, so a
    # large group of copies grows together without comparing all its pairs.
    links, members = None, met.withColumn("component", F.col("node"))
    for turn in range(CENTER_ROUNDS):
        order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
        centers = members.groupBy("key").agg(F.min_by("node", order).alias("center"),
                                             F.min_by("component", order).alias("_group"))
        nearest = members.join(centers, "key").where("component != _group") \
            .groupBy("node", "center").agg(F.count(F.lit(1)).alias("times")) \
            .groupBy("node").agg(F.max(F.struct("times", "center")).alias("best"))
        found_links = _linked(sets, nearest.select(F.col("node").alias("a"), F.col("best.center").alias("b")))
        links = stored(found_links if links is None else links.union(found_links), "center-links")
        grouped = components(links)
        members = stored(met.join(grouped, "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("component")), "members")

    # Groups that still meet in a bucket are opened where the bound allows.
    several = members.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x < y").select("key")
    open_buckets = stored(members.join(several, "key"), "open-buckets")
    grown = heads.join(grouped, "node", "left").select(
        F.coalesce("component", "node").alias("component"), F.col("n").alias("least"), "columns", "keys")
    single = grown.join(grouped.select("component").distinct(), "component", "left_anti")
    several_rows = _group_rows(grown.join(grouped.select("component").distinct(), "component", "left_semi"))
    matrix = single.unionByName(several_rows, allowMissingColumns=True)
    pairs = stored(_qualifying(open_buckets.select("key", "component").distinct()
                               .join(matrix, "component")), "open-groups")
    side = open_buckets.select("component", "node").distinct().join(heads.drop("keys"), "node") \
        .select("component", "node", "n", "columns")
    # The larger group comes second: its members are matched inside the last join,
    # where the bound between single documents decides at once.
    size = side.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    sized = pairs.join(size.toDF("first", "n_first"), "first").join(size.toDF("second", "n_second"), "second")
    swap = F.col("n_first") > F.col("n_second")
    every = stored(sized.select(F.when(swap, F.col("second")).otherwise(F.col("first")).alias("small"),
                                F.when(swap, F.col("first")).otherwise(F.col("second")).alias("large"),
                                F.greatest("n_first", "n_second").alias("members")), "group-pairs")
    ordered = every.where(F.col("members") <= TILE // 8).drop("members")
    crowded = every.where(F.col("members") > TILE // 8).drop("members")
    near = (100 + PERCENT) * _overlap(F.col("columns_a"), F.col("columns_b")) \
        >= PERCENT * (F.col("n_a") + F.col("n_b"))
    likely = ordered.join(side.toDF("small", "a", "n_a", "columns_a"), "small") \
        .join(side.toDF("group", "b", "n_b", "columns_b"), (F.col("large") == F.col("group")) & near) \
        .select("a", "b")
    more = stored(_linked(sets, likely).union(_opened_tiles(crowded, side, sets)), "group-links")
    final = grouped if more.isEmpty() else components(links.union(more))

    own_set = found.select("node", "doc_id", "n", "same").join(member, ["same", "n"], "left")
    return own_set.join(final.withColumnRenamed("node", "member"), "member", "left").select(
        "node", "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "member", "node").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): ``n_shingles`` and ``component_id``, the smallest
    doc_id of the documents reachable by links."""
    rows = stored(row_groups(docs), "row-groups")
    first = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "component").select("doc_id", "n_shingles", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    ship_package(spark)
    return near_duplicates(read_table(spark, tables_dir, "documents"))
