"""Keep opioid death counts per county-month current while death files land.

Landed record files are read with Structured Streaming's file source, oldest
modification time first. Each micro-batch is screened exactly like the batch
jobs (stream-static joins to the small lookups), copies of a line are dropped
by a streaming de-duplication on (file_name, line_no), and counts are kept by
a streaming aggregation. The state store and the checkpoint make a restart
resume without losing or recounting lines.

No line is ever too late: supplement files and backfills may land years after
others, so the de-duplication keeps one small key per counted death instead of
letting keys expire. A durable state store holds them off the executors' heap.

Every batch publishes the complete current counts as a new committed attempt
of one table (see :mod:`mortality_panel.sources.panel_files`); readers take the
latest commit, so a replayed batch only republishes the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mortality_panel.functions.keys import PANEL_KEYS
from mortality_panel.operators import cohort as co
from mortality_panel.session import new_work_dir
from mortality_panel.sources import panel_files as pf
from mortality_panel.sources.lookups import OPIOID, UNDERLYING
from mortality_panel.sources.records import candidate_lines
from mortality_panel.sources.tables import MortalityInputs

LANDED_SCHEMA = "file_name string, line_no bigint, line string, file_modified timestamp"
COUNTS_PART = "counts"
COUNT_COLUMNS = ("fips", "year", "month", "opioid_death")


def opioid_counts_stream(spark: SparkSession, landing_dir: str, lookups: MortalityInputs,
                         files_per_batch: int = 16) -> DataFrame:
    """Streaming DataFrame of on-grid opioid deaths per county-month.

    ``lookups`` supplies the code sets, the crosswalk and the county list;
    its death lines are not read.
    """
    landed = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    lines = candidate_lines(landed)
    cohort = co.select_cohort(lines, lookups.codes(UNDERLYING), lookups.codes(OPIOID))
    records = co.screen_records(cohort, lookups.state_codes)
    counties = lookups.county_codes.where(F.col("county").isNotNull()).select("fips")
    on_grid = co.on_spine(counties, records)
    once = on_grid.dropDuplicates(["file_name", "line_no"])
    return once.groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("opioid_death"))


def _publisher(output_root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        pf.write_committed(batch.select(*COUNT_COLUMNS), output_root, COUNTS_PART)
    return publish


def start_opioid_counts(spark: SparkSession, landing_dir: str, lookups: MortalityInputs,
                        checkpoint_dir: str, output_root: str, available_now: bool = True,
                        files_per_batch: int = 16) -> StreamingQuery:
    """Start the counting stream; with ``available_now`` it stops when caught up."""
    counts = opioid_counts_stream(spark, landing_dir, lookups, files_per_batch)
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_publisher(output_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest published counts."""
    latest = pf.committed(spark, output_root)
    if COUNTS_PART not in latest:
        return spark.createDataFrame([], "fips int, year int, month int, opioid_death bigint")
    return pf.read_part(spark, output_root, COUNTS_PART, latest[COUNTS_PART])


def stream_opioid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``death_lines`` as a stream to its end and return the counts it published."""
    # As a pattern, the path may be one file or a folder of files.
    landed = f"{tables_dir}/death_lines.parque[t]"
    output = new_work_dir(spark, "stream-counts")
    start_opioid_counts(spark, landed, MortalityInputs.from_dir(spark, tables_dir),
                        new_work_dir(spark, "stream-checkpoint"), output).awaitTermination()
    return read_counts(spark, output)
