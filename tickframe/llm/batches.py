"""Arrow batches in and out of Python for operators that read whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

#: Rows of one output batch. Input batches hold whole texts and are cut by Spark.
OUT_ROWS = 4096


def map_rows(df: DataFrame, inputs: list[Column], work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Run `work` over the rows of each partition, as tuples of `inputs`.

    `work` sees one lazy stream of rows and yields tuples in the order of
    `schema`. Only one Arrow batch each way is held in memory. Binary inputs
    arrive as bytes, strings as str.
    """
    ship_package(df.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out = to_arrow_schema(StructType.fromDDL(schema))

    def stream(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield from zip(*(c.to_pylist() for c in part.columns))

    def run(batches):
        import pyarrow as pa

        rows: list[tuple] = []
        size = 0
        for row in work(stream(batches)):
            rows.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str)))
            if len(rows) >= OUT_ROWS or size > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out.types)], schema=out)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out.types)], schema=out)

    return df.select(*(c.alias(f"c{i}") for i, c in enumerate(inputs))).mapInArrow(run, schema)


def utf8(column: Column) -> Column:
    """The UTF-8 bytes of a text column, null as empty."""
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")
