"""Prepare a corpus for training: filter, de-duplicate, mix and pack its documents.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` stores
it and hands the stored copy to the next stage. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm import near_duplicates, sequence_packing, source_mixing, span_dedup, toxicity
from mortality_panel.llm.common import free_name, read_table, stored
from mortality_panel.llm.tokens import tokenizer_path
from mortality_panel.session import ship_package


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain calls toxic."""
    ship_package(spark)
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, chain).where(~F.col("is_toxic")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of every group of near duplicates, and one of exact copies."""
    ship_package(spark)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    row = free_name(docs, "_row")
    first = near_duplicates.row_groups(docs.select("doc_id", "text")).groupBy("component") \
        .agg(F.min_by("node", order).alias(row)).select(row)
    return docs.withColumn(row, near_duplicates.row_key()).join(first, row, "left_semi") \
        .dropDuplicates([row]).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents that had nothing else."""
    ship_package(spark)
    cut = span_dedup.remove_repeats(docs).where("n_removed = 0 or trim(text) != ''")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text"))
                          .otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target weights."""
    shares = source_mixing.source_shares(docs)
    return source_mixing.with_repeats(docs, shares).where("repeats > 0") \
        .withColumn(free_name(docs, "_copy"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))) \
        .select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return sequence_packing.pack_documents(docs, tokenizer_path(sequence_packing.TOKENIZER))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
