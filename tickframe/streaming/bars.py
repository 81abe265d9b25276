"""Current-bar table maintenance: a higher revision replaces a lower one.

The merge is an aggregate over the stored table and the incoming bars, keyed
by (symbol, date), that keeps the row with the highest revision. Repeats and
lower revisions arriving late therefore change nothing, and applying the same
input twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.quotes import bars_current

BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "revision", "published_at")


def merge_bars(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The current bars after applying `incoming` on top of `current`."""
    new = bars_current(incoming)
    if current is None:
        return new
    return bars_current(current.select(*BAR_COLUMNS).unionByName(new.select(*BAR_COLUMNS)))


def merge_current_bars(spark: SparkSession, bars: DataFrame, target: str) -> DataFrame:
    """Merge `bars` into the current-bars table at `target` and return it.

    The table is stored as numbered versions below `target`; a merge writes
    the next version, so a reader never sees a half-written table.
    """
    from tickframe.streaming.store import VersionedTable

    table = VersionedTable(spark, target)
    merged = merge_bars(table.read(), bars)
    return table.commit(merged.repartition("symbol", "date"))


def _stream_batch(table, batch: DataFrame, batch_id: int) -> None:
    table.commit(merge_bars(table.read_before(batch_id), batch), version=batch_id)


def bars_current_stream(spark: SparkSession, source: DataFrame, target: str, checkpoint: str, trigger=None):
    """Start a stream that upserts arriving bars into the current-bars table.

    `source` is a streaming DataFrame of bars. Each micro-batch writes the
    table version numbered by its batch id, so a batch replayed after a
    restart rewrites the same version instead of applying twice.
    """
    from tickframe.streaming.store import VersionedTable

    table = VersionedTable(spark, target)
    w = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda b, i: _stream_batch(table, b, i)
    )
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


__all__ = ["BAR_COLUMNS", "bars_current_stream", "merge_bars", "merge_current_bars"]
