"""Show how corpus filters interact: what each removes in every order of application.

Every filter is evaluated once per document and its failure kept as one bit. Counts
per mask of failed filters add up, so all orders follow from one small table.

The duplicate filter needs other documents. A counting Bloom sketch of all texts goes
first: every task counts the cells of its own texts, and the counts are merged. A text
with a cell that no other text falls into has no copy. Only the remaining texts are
sent over the network and compared in full.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table, stored, words

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # percent of the words
MOST_CAPITALS = 10  # percent of the code points
SYMBOLS = "[#$%&*|]"

CELLS_PER_TEXT = 8
# The merged sketch goes to all tasks; of this many cells it takes 128 MB at most. Beyond
# 134 million texts it clears a smaller part of them, and the result stays the same.
MOST_CELLS = 1 << 30


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def own_failures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, ``part`` (its language), hash of its text, and ``mask`` with a
    bit for each of these that is true:

    A: fewer than 100 words; B: under 80% of the words are distinct; C: over 10% of the
    code points are capitals A-Z; D: the text holds one of ``#$%&*|``.
    """
    measured = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                           _text().alias("text"), words(F.col("text")).alias("words"))
    n = F.size("words")
    fails = {
        "A": n < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT * n,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }
    mask = sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in fails.items()), F.lit(0))
    return measured.select("doc_id", "part", F.xxhash64("text").alias("hash"), mask.alias("mask"))


def _cells(cells: int) -> list[Column]:
    """The two cells of a ``hash``; ``cells`` is a power of two."""
    return [F.col("hash").bitwiseAND(cells - 1),
            F.shiftrightunsigned("hash", 32).bitwiseAND(cells - 1)]


def repeated_cells(hashes: DataFrame, cells: int) -> DataFrame:
    """The merged sketch as bitmaps of the cells that were counted twice or more."""
    return hashes.select(F.explode(F.array(*_cells(cells))).alias("cell")) \
        .groupBy("cell").agg(F.count(F.lit(1)).alias("times")).where("times > 1") \
        .groupBy(F.bitmap_bucket_number("cell").alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap"))


def with_possible_repeats(rows: DataFrame, sketch: DataFrame, cells: int) -> DataFrame:
    """Add ``may_repeat``: both cells of the row's ``hash`` were counted twice or more."""
    columns, found = rows.columns, F.lit(True)
    for number, cell in enumerate(_cells(cells)):
        at = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
        seen = F.coalesce(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False))
        rows = rows.withColumn("bucket", F.bitmap_bucket_number(cell)) \
            .join(F.broadcast(sketch), "bucket", "left") \
            .withColumn(f"seen_{number}", seen).drop("bucket", "bitmap")
        found = found & F.col(f"seen_{number}")
    return rows.select(*columns, found.alias("may_repeat"))


def failures(docs: DataFrame) -> DataFrame:
    """The masks of ``own_failures`` with E: a smaller doc_id has exactly the same text.

    A null text counts as an empty one. Rows without a doc_id come after all others,
    and rows that share doc_id and text either all fail E or none does.
    """
    own = stored(own_failures(docs), "filter-masks")
    cells = min(MOST_CELLS, 1 << max(15, (CELLS_PER_TEXT * own.count() - 1).bit_length()))
    sketch = stored(repeated_cells(own, cells), "text-sketch")
    texts = docs.select(F.col("doc_id").cast("long"), _text().alias("text")) \
        .withColumn("hash", F.xxhash64("text"))
    first = with_possible_repeats(texts, sketch, cells).where("may_repeat").groupBy("text") \
        .agg(F.min("doc_id").alias("first_id"), F.first("hash").alias("first_hash"))
    # Joined by doc_id and not by text, so a text with many copies makes no large group.
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash") == F.col("first_hash"))
    repeated = F.col("may_repeat") & F.col("first_hash").isNull()
    return with_possible_repeats(own, sketch, cells) \
        .join(first.select("first_id", "first_hash"), is_first, "left") \
        .select("doc_id", "part", (F.col("mask") + F.when(repeated, _bit("E")).otherwise(0)).alias("mask"))


def mask_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask, and how many of them are labelled good or toxic.

    A document with several labels is good if one of them says so, and toxic likewise.
    """
    label = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")) \
        .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
             F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return failed.join(label, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def _letters_mask(letters: Column) -> Column:
    return sum((F.when(F.contains(letters, F.lit(x)), _bit(x)).otherwise(0) for x in FILTERS), F.lit(0))


def audit(counts: DataFrame) -> DataFrame:
    """Effects of every filter at its step of every order, from the mask counts.

    ``removed`` fail here first, ``redundant`` were removed earlier but fail here too, and
    ``unique_fails`` fail nothing else. ``shapley`` is what a filter removes in all orders
    together: a document that fails k filters counts for each of them in one order of k.
    Without documents there are no rows.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = counts.withColumn("filter_order", F.explode(F.lit(orders))) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))) \
        .withColumn("own", _letters_mask(F.substring("filter_order", F.col("step"), F.lit(1)))) \
        .withColumn("earlier", _letters_mask(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    mask = F.col("mask")
    fails = mask.bitwiseAND(F.col("own")) != 0
    gone = mask.bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0))

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"), total(mask == F.col("own")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"), total(~gone & fails, "toxic").alias("toxic_lost"),
        total(fails, F.col("n") * F.floor(len(orders) / F.bit_count("mask"))).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of five corpus filters in all orders, per language."""
    docs = read_table(spark, tables_dir, "documents")
    return audit(mask_counts(failures(docs), read_table(spark, tables_dir, "labels")))
