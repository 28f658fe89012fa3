"""Compare a Spark job's result with its DuckDB reference query.

The Spark result is written to parquet and both sides are compared inside
DuckDB with ``EXCEPT ALL`` in both directions, so duplicates count and large
grid-sized results need not pass through Python.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

from mortality_panel.plans.oracle import oracle_queries

INPUT_TABLES = ("death_lines", "state_codes", "county_codes", "county_population", "icd_code_sets")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def reference_columns(tables_dir: str, name: str) -> list[str]:
    con = connect(tables_dir)
    cur = con.execute(f"SELECT * FROM ({oracle_queries()[name]}) LIMIT 0")
    return [d[0] for d in cur.description]


def compare(spark_df, tables_dir: str, name: str, scratch: str | None = None) -> int:
    """Assert that the Spark result equals the reference rows; return the row count."""
    sql = oracle_queries()[name]
    assert spark_df.columns == reference_columns(tables_dir, name), \
        f"{name}: columns {spark_df.columns}"
    out = os.path.join(scratch or tempfile.mkdtemp(prefix="run-"), name)
    spark_df.write.parquet(out)
    con = connect(tables_dir)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE VIEW want AS {sql}")
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert not missing and not extra and n_got == n_want, \
        f"{name}: {n_got} rows vs {n_want}; missing {missing}; unexpected {extra}"
    return n_got
