"""Word rules and stored intermediate tables that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.session import new_work_dir

# The white space that separates words: space, tab, and the line and page breaks.
SPACES = " \t\n\x0b\x0c\r"
# Rows of a summary that may be copied to every task.
MOST_COPIED = 100_000


def without(text: Column, characters: str, instead: str = "") -> Column:
    """Replace each of a few ASCII characters; ``replace`` scans bytes, so it is
    several times faster than ``translate`` or a regular expression."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    spaced = without(F.coalesce(text, F.lit("")), SPACES[1:], " ")
    return F.array_remove(F.split(spaced, " "), "")


def n_words(text: Column) -> Column:
    """Number of words, counted as the places where a word begins."""
    return F.size(words(text)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The stored copy cuts the lineage: a lost executor costs a re-read of these
    files, not a recomputation, and several readers share one computation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copied_if_small(df: DataFrame, name: str) -> DataFrame:
    """Store a small summary and mark it for copying to every task of a join.

    Beyond ``MOST_COPIED`` rows it is not marked, and Spark joins it by shuffling.
    """
    kept = stored(df, name)
    return F.broadcast(kept) if kept.count() <= MOST_COPIED else kept


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
