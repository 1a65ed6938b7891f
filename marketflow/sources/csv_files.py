"""Landed CSV files: tokenized per file, then bound to columns by header name in Spark.

Each landed file version is one row holding the whole UTF-8 text.  Splitting
RFC 4180 records (quoted commas, doubled quotes, line breaks inside quotes,
CRLF, a byte-order mark) has no Spark expression, so one ``mapInPandas`` step
tokenizes each file with Python's ``csv`` module.  It emits one row per data
record with the header and the raw fields; everything after that - binding by
name, cleaning, typing - is Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions import json as J

TOKENS_SCHEMA = (
    "file_id long, path string, modified_at timestamp, row int, "
    "header array<string>, fields array<string>"
)
# Columns the quote feed reads from a CSV record.
CSV_COLUMNS = ("symbol", "name", "price_usd", "market_cap")
_CHUNK = 20_000

# The tokenizer below runs in Python workers; shipping this module's code with
# the task means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _records(content: str) -> Iterator[tuple[int, list[str], list[str | None]]]:
    if content.startswith("\ufeff"):
        content = content[1:]
    # QUOTE_NOTNULL reads an empty unquoted field as None and "" as ''.
    reader = csv.reader(io.StringIO(content, newline=""), quoting=csv.QUOTE_NOTNULL)
    header = None
    row = 0
    for rec in reader:
        if not rec or (len(rec) == 1 and (rec[0] is None or not rec[0].strip())):
            continue
        if header is None:
            header = [h if h is not None else "" for h in rec]
            continue
        yield row, header, rec
        row += 1


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        out: dict[str, list] = {k: [] for k in ("file_id", "path", "modified_at", "row", "header", "fields")}
        for file_id, path, modified_at, content in zip(
            pdf["file_id"], pdf["path"], pdf["modified_at"], pdf["content"]
        ):
            if content is None:
                continue
            for row, header, fields in _records(content):
                out["file_id"].append(file_id)
                out["path"].append(path)
                out["modified_at"].append(modified_at)
                out["row"].append(row)
                out["header"].append(header)
                out["fields"].append(fields)
                if len(out["row"]) >= _CHUNK:
                    yield pd.DataFrame(out)
                    out = {k: [] for k in out}
        if out["row"]:
            yield pd.DataFrame(out)


def csv_tokens(drops: DataFrame) -> DataFrame:
    """One row per non-blank data record: file_id, path, modified_at, row, header, fields.

    ``row`` counts data records from 0 in every file version.  An empty
    unquoted field is null; a quoted empty field is ''.
    """
    return drops.select("file_id", "path", "modified_at", "content").mapInPandas(
        _tokenize, TOKENS_SCHEMA
    )


def column(name: str) -> Column:
    """The field bound to header ``name``; null if the header lacks it or the row is short."""
    at = F.array_position(F.col("header"), F.lit(name))
    return F.when(at > 0, F.get(F.col("fields"), (at - 1).cast("int")))


def scan_csv(drops: DataFrame) -> DataFrame:
    """All-text quote rows of every file version, columns bound by header name."""
    return csv_tokens(drops).select(
        "file_id", "row", *[column(c).alias(c) for c in CSV_COLUMNS]
    )


def row_id(symbol_name: str = "symbol") -> Column:
    """Lineage id ``<row>_<symbol as written>``.

    The symbol part is empty when the header has no symbol column and the
    text ``None`` when the row is too short to hold it.
    """
    at = F.array_position(F.col("header"), F.lit(symbol_name))
    part = (
        F.when(at == 0, F.lit(""))
        .when(at > F.size("fields"), F.lit("None"))
        .otherwise(F.coalesce(F.get(F.col("fields"), (at - 1).cast("int")), F.lit("")))
    )
    return F.concat(F.col("row").cast("string"), F.lit("_"), part)


def raw_json() -> Column:
    """The record as a JSON object of header names to values; missing and empty values are null."""
    values = F.transform(F.col("fields"), lambda x: F.nullif(x, F.lit("")))
    return J.object_text(F.col("header"), values)


def csv_row_ids(drops: DataFrame) -> DataFrame:
    return csv_tokens(drops).select("file_id", "row", row_id().alias("row_id"))


def encode_json(drops: DataFrame) -> DataFrame:
    return csv_tokens(drops).select("file_id", "row", raw_json().alias("raw_data"))


def scan_modified_files(drops: DataFrame, mark) -> DataFrame:
    """File versions modified strictly after ``mark``; every version when there is no mark.

    ``mark`` is a timestamp literal or None.  The filter sits right on the scan
    so Parquet statistics can skip older row groups.
    """
    if mark is None:
        return drops
    return drops.where(F.col("modified_at") > F.lit(mark).cast("timestamp"))
