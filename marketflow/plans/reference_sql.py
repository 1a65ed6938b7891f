"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of the same name returns
with its default parameters, over the tables registered as views under their
own names.  They serve as an independent check of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_views(con, folder: str, names) -> None:
    """Register ``<folder>/<name>.parquet`` as view ``name`` in a DuckDB connection."""
    for name in names:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path.as_posix()}')")
