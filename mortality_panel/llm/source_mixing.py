"""Mix sources to target weights with hash-threshold histograms.

A source's target divided by its size gives whole repeats of every document
plus a remainder. The remainder goes to the documents whose hash lies below a
threshold: words are summed per source and hash bucket, the bucket where the
running sum reaches the remainder is found, and only that bucket is summed
again by the next digits of the hash. The mix is then a plain filter on the
hash; documents are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mortality_panel.llm.common import free_name, n_words, read_table, stored

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Bits of the document hash that each refinement adds; the last reaches single documents.
DIGITS = (12, 12, 39)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size and target, from rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share
    all words. A target stops at ``max_repeats`` times its source's size; the
    excess is shared again by weight until no target is above. Only this table,
    one row per source, is put in order.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    listed = by_source.withColumn("weight", weight) \
        .withColumn("limit", (F.col("source_size") * max_repeats).cast("double"))
    # Sources reach their limit in the order of limit per weight, so one running
    # sum tells for each whether the level still exceeds it.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) \
        - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = listed.withColumn("full", F.col("limit") <= F.col("weight") * left / weight_left)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - taken) / open_weight
    return levels.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def _digits(shift: int, bits: int) -> Column:
    return F.shiftright(F.col("hash"), shift).bitwiseAND(F.lit((1 << bits) - 1))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the repeats of every document and the hash ``below`` which one more is taken."""
    repeats = F.when(F.col("source_size") > 0,
                     F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = targets.withColumn("repeats", repeats) \
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size")) \
        .withColumn("low", F.lit(0).cast("long"))
    state = stored(state, "mix-targets")
    shift = sum(DIGITS)
    for bits in DIGITS:
        inside = docs if shift == sum(DIGITS) else docs.join(
            state.select(F.col("source").alias("_source"), F.col("low").alias("_low")),
            F.col("source").eqNullSafe(F.col("_source"))
            & (F.shiftright("hash", shift) == F.shiftright("_low", shift)), "left_semi")
        shift -= bits
        sums = inside.groupBy("source", _digits(shift, bits).alias("digit")) \
            .agg(F.sum("size").alias("size")).where("size > 0")
        running = F.sum("size").over(Window.partitionBy("source").orderBy("digit"))
        # The first bucket whose running sum passes what is left of the target.
        reached = sums.withColumn("running", running) \
            .join(state.select(F.col("source").alias("_source"), "rest"),
                  F.col("source").eqNullSafe(F.col("_source"))).where("running > rest") \
            .groupBy("_source").agg(F.min(F.struct("digit", "running", "size")).alias("b"))
        left = F.col("rest") - (F.col("b.running") - F.col("b.size"))
        step = F.shiftleft(F.col("b.digit"), shift)
        if shift == 0:
            # A single hash value is left: take it if that ends nearer the target.
            step = step + F.when(2 * left >= F.col("b.size"), 1).otherwise(0)
        top = F.lit((1 << 63) - 1)
        state = state.join(reached, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "repeats",
            F.when(F.col("b").isNull(), F.col("rest")).otherwise(left).alias("rest"),
            F.when(F.col("b").isNull(), F.when(F.col("rest") > 0, top).otherwise(F.col("low")))
            .otherwise(F.col("low") + step).alias("low"))
        state = stored(state, "mix-thresholds")
    return state.withColumnRenamed("low", "below").drop("rest")


def _hash(salt: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.col("doc_id").cast("string")), 1)


def source_shares(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                  max_repeats: int = MAX_REPEATS, salt: str = "mix") -> DataFrame:
    """Per source its size, its target and what each of its documents gives to the mix.

    ``docs`` holds doc_id, text and source. A null text has size 0; a null source
    is a source of its own. Documents are taken ``repeats`` times, and once more
    if their hash lies ``below`` the threshold.
    """
    sizes = stored(docs.select("source", n_words(F.col("text")).alias("size"),
                               _hash(salt).alias("hash")), "mix-sizes")
    return _thresholds(sizes, source_targets(sizes, weights, max_repeats))


def with_repeats(docs: DataFrame, shares: DataFrame, salt: str = "mix") -> DataFrame:
    """Add ``repeats``, ``source_size`` and ``target`` to the documents; all columns are kept.

    ``shares`` has one row per source and is stored, so Spark knows its size and
    broadcasts it while it is small. The choice depends on doc_id and ``salt``
    alone: reruns agree, and rows with the same doc_id are taken or left together.
    """
    own = {c: free_name(docs, f"_{c}") for c in shares.columns}
    given = shares.select(*[F.col(c).alias(name) for c, name in own.items()])
    kept = [F.col(c) for c in docs.columns if c not in ("repeats", "source_size", "target")]
    return docs.join(given, F.col("source").eqNullSafe(F.col(own["source"]))).select(
        *kept, F.col(own["source_size"]).alias("source_size"), F.col(own["target"]).alias("target"),
        (F.col(own["repeats"]) + (_hash(salt) < F.col(own["below"])).cast("long")).alias("repeats"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
    return with_repeats(sized, source_shares(docs)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"), "source")
