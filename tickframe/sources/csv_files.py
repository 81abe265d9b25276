"""Quote records out of whole landed CSV files, one file per row."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import ship_package
from tickframe.sources.tables import QUOTE_FIELDS, REQUIRED_QUOTE_FIELDS


def file_records(content: str) -> Iterator[list[str | None]] | None:
    """The quote fields of each record of a CSV text, matched by header name, or None if the file is rejected.

    A file is rejected when it is empty or its header lacks or repeats a
    required column. Empty lines are skipped; empty and missing fields are
    null; other columns are ignored.
    """
    csv.field_size_limit(1 << 31)
    records = (r for r in csv.reader(io.StringIO(content, newline="")) if r)
    header = next(records, [])
    if any(header.count(c) != 1 for c in REQUIRED_QUOTE_FIELDS):
        return None
    at = [header.index(c) if c in header else len(header) for c in QUOTE_FIELDS]
    return ([(r[i] or None) if i < len(r) and i < len(header) else None for i in at] for r in records)


def parse_files(files: DataFrame) -> DataFrame:
    """Rows of (file_id, accepted, quote fields) from (file_id, content).

    An accepted file gives one row per record, a rejected one a single row
    without fields. Works on batch and streaming tables.
    """
    ship_package(files.sparkSession)
    names = ["file_id", "accepted", *QUOTE_FIELDS]

    def run(batches):
        import pyarrow as pa

        schema = pa.schema([("file_id", pa.int64()), ("accepted", pa.bool_()), *((c, pa.string()) for c in QUOTE_FIELDS)])

        def batch(rows):
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)

        for b in batches:
            rows = []
            for file_id, content in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                records = file_records(content or "")
                if records is None:
                    rows.append((file_id, False))
                    continue
                for r in records:
                    rows.append((file_id, True, *r))
                    if len(rows) == 10_000:
                        yield batch(rows)
                        rows = []
            if rows:
                yield batch(rows)

    fields = ", ".join(f"`{c}` string" for c in QUOTE_FIELDS)
    return files.select(F.col("file_id").cast("long"), "content").mapInArrow(run, f"file_id long, accepted boolean, {fields}")
