"""Joins that match each row with what was known at its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, facts: DataFrame, keys: Sequence[str], at: str, known_at: str, version: str, values: Sequence[str]) -> DataFrame:
    """Add `version`, `known_at` and `values` of the highest version of a fact that was known at the time `at` of each row.

    Facts match on all `keys` and count from `known_at` on, a row of the same
    instant included. A later but lower version never replaces a higher one.
    Rows without such a fact, or with a null key, get nulls; no row is lost or
    repeated. Rows and facts meet in one shuffle by `keys`, in order of time,
    so no row is paired with any of its facts.
    """
    fact = F.struct(version, known_at, *values)
    kind = facts.select(fact.alias("f")).schema["f"].dataType
    left = rows.select(*keys, F.struct(*rows.columns).alias("_row"), F.col(at).alias("_at"), F.lit(None).cast(kind).alias("_fact"))
    right = facts.select(*keys, F.lit(None).cast(left.schema["_row"].dataType).alias("_row"), F.col(known_at).alias("_at"), fact.alias("_fact"))
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    so_far = Window.partitionBy(*keys).orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = left.where(complete).unionByName(right.where(complete)).withColumn("_fact", F.max("_fact").over(so_far))
    met = met.where("_row is not null").unionByName(left.where(~complete))
    return met.select("_row.*", *[F.col("_fact")[c].alias(c) for c in (version, known_at, *values)])
