"""Panel outputs on storage: yearly outputs, the combined table, and a commit log.

Outputs are never overwritten or deleted. Each write goes to a fresh
``attempt=<id>`` folder and becomes visible only when a row naming it is
appended to the commit log, a small parquet table. Readers take the latest
committed attempt of each part, so a rerun replaces a year's output without
adding rows, and a write that stopped half-way is never read.

The log also keeps each part's columns, so CSV outputs are read without looking at
their headers first. They are aligned by column name, never by position: only parts
with the same columns in the same order are read together.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mortality_panel.functions.keys import PANEL_KEYS

COMMIT_SCHEMA = "part string, attempt string, committed_at timestamp, columns array<string>"
# Spark types of the panel columns that are not counts.
KEY_TYPES = {
    "fips": T.IntegerType(), "county": T.StringType(), "state": T.StringType(),
    "year": T.IntegerType(), "month": T.IntegerType(), "fips_bymonth": T.LongType(),
    "state_fips": T.IntegerType(), "state_abbr": T.StringType(), "yearmonth": T.IntegerType(),
    "poptot": T.LongType(), "death_rate": T.DoubleType(),
}
# Keep spaces and quotes exactly as they are in names.
CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "escape": '"'}
# An unquoted empty field is NULL, a quoted one is empty text.
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\x01"}
BYTE_ORDER_MARK = "\ufeff"
RECORD_END = "\r\n"


def panel_schema(columns: Sequence[str]) -> T.StructType:
    """Schema of panel columns: known keys typed, every other column a count."""
    return T.StructType([T.StructField(c, KEY_TYPES.get(c, T.LongType()), True) for c in columns])


def new_attempt() -> str:
    return uuid.uuid4().hex


def part_path(root: str, part: str, attempt: str) -> str:
    return f"{root}/data/{part}/attempt={attempt}"


def write_part(df: DataFrame, root: str, part: str, fmt: str = "parquet") -> str:
    """Write one part (a year, the combined table) to a fresh attempt folder."""
    attempt = new_attempt()
    writer = df.write.mode("errorifexists")
    path = part_path(root, part, attempt)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return attempt


def write_parts(df: DataFrame, root: str, by: str, parts: Sequence[str], fmt: str) -> str:
    """Write the parts ``<by>=<value>`` of ``df`` in one job and commit them together.

    Returns the attempt id.
    """
    attempt = new_attempt()
    writer = df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(by, "attempt")
    writer = writer.options(**CSV_WRITE_OPTIONS) if fmt == "csv" else writer
    writer.format(fmt).save(f"{root}/data")
    commit(df.sparkSession, root, parts, attempt, [c for c in df.columns if c != by])
    return attempt


def commit(spark: SparkSession, root: str, parts: str | Sequence[str], attempt: str,
           columns: Sequence[str]) -> None:
    """Make an attempt visible: append one row per part to the commit log."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(p, attempt, now, list(columns)) for p in ([parts] if isinstance(parts, str) else parts)]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(f"{root}/_commits")


def latest_commits(spark: SparkSession, root: str) -> dict[str, tuple[str, list[str]]]:
    """Latest committed attempt of each part and its columns (one small row per part)."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
        rows = log.groupBy("part").agg(F.max_by(F.struct("attempt", "columns"), "committed_at").alias("last")) \
            .select("part", "last.*").collect()
    except Exception as err:  # the log does not exist before the first commit
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {r["part"]: (r["attempt"], r["columns"]) for r in rows}


def committed(spark: SparkSession, root: str) -> dict[str, str]:
    """Latest committed attempt of each part."""
    return {part: attempt for part, (attempt, _) in latest_commits(spark, root).items()}


def write_committed(df: DataFrame, root: str, part: str, fmt: str = "parquet") -> str:
    """Write a part and commit it; returns the attempt id."""
    attempt = write_part(df, root, part, fmt)
    commit(df.sparkSession, root, part, attempt, df.columns)
    return attempt


def read_part(spark: SparkSession, root: str, part: str, attempt: str) -> DataFrame:
    """Read one committed part that was stored as parquet."""
    return spark.read.parquet(part_path(root, part, attempt))


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by name with panel types; an absent count is 0."""
    schema = panel_schema(columns)
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.LongType) and f.name not in KEY_TYPES:
            out.append(F.lit(0).cast("long").alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_parts(spark: SparkSession, root: str, parts: Sequence[str], fmt: str,
               columns: Sequence[str]) -> DataFrame:
    """Stack committed parts, each aligned to ``columns`` by name."""
    latest = latest_commits(spark, root)
    alike: dict[tuple[str, ...], list[str]] = {}
    for part in parts:
        if part in latest:
            attempt, stored = latest[part]
            alike.setdefault(tuple(stored), []).append(part_path(root, part, attempt))
    out = spark.createDataFrame([], panel_schema(columns)) if not alike else None
    for stored, paths in alike.items():
        if fmt == "csv":
            text = T.StructType([T.StructField(c, T.StringType()) for c in stored])
            frame = spark.read.schema(text).options(**CSV_READ_OPTIONS).csv(paths)
        else:
            frame = spark.read.schema(panel_schema(stored)).parquet(*paths)
        frame = conform(frame, columns)
        out = frame if out is None else out.unionByName(frame)
    return out


def write_combined(panel: DataFrame, root: str, tasks: int, fmt: str = "csv") -> str:
    """Write the combined panel sorted by fips, year, month, and commit it.

    ``tasks`` write ranges of it side by side; without a number, Spark would give a small
    table to a single task.
    """
    ordered = panel.repartitionByRange(max(1, tasks), *PANEL_KEYS).sortWithinPartitions(*PANEL_KEYS)
    return write_committed(ordered, root, "combined", fmt)


def _csv_field(column: str) -> Column:
    """A value as a CSV field: NULL is empty, quotes only where they are needed."""
    text = F.col(column).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((text == "") | text.rlike('[,"\\r\\n]'), quoted).otherwise(text), F.lit(""))


def write_single_csv(panel: DataFrame, path: str) -> str:
    """Write the panel to ``path`` as one CSV file that spreadsheets open correctly.

    The file is UTF-8 with a byte-order mark, a header and CRLF line ends, sorted by
    fips, year, month. One task writes it; its size is bounded by counties x years x
    12 rows, whatever the number of deaths.
    """
    header = panel.sparkSession.range(1).select(
        *[F.lit(None).cast("int").alias(k) for k in PANEL_KEYS],
        F.lit(BYTE_ORDER_MARK + ",".join(panel.columns)).alias("text"))
    rows = panel.select(*PANEL_KEYS, F.concat_ws(",", *map(_csv_field, panel.columns)).alias("text"))
    header.unionByName(rows).repartition(1) \
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in PANEL_KEYS]) \
        .select("text").write.option("lineSep", RECORD_END).text(path)
    return path


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a single CSV file as (record_no, text), numbered from 1.

    The text reader drops a byte-order mark, so the first record gets it back.
    """
    mark = F.encode(F.lit(BYTE_ORDER_MARK), "UTF-8")
    marked = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path) \
        .select(F.substring("content", 1, 3) == mark).first()[0]
    lines = spark.read.option("lineSep", RECORD_END).text(path) \
        .select(F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("at"), F.col("value").alias("text"))
    numbered = lines.select(F.row_number().over(Window.orderBy("block", "at")).cast("long")
                            .alias("record_no"), "text")
    start = F.when((F.col("record_no") == 1) & F.lit(marked), BYTE_ORDER_MARK).otherwise("")
    return numbered.select("record_no", F.concat(start, "text").alias("text"))
