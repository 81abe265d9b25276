"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight (the
Efraimidis-Spirakis scheme); the documents of a source are taken in the order
of their keys until their sizes reach the source's budget. A budget above the
source's size takes all of it once or twice first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import materialize, run_dir

#: Key ranges of each source that are summed and sorted apart from each other.
RANGES = 4096
#: Columns that a mix adds to its documents.
MIXED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    space = lambda c: c.isin(*" \t\n\x0b\f\r").cast("long")
    count = F.size(F.split(text, r"[ \t-\r]+")) - space(F.substring(text, 1, 1)) - space(F.substring(text, -1, 1))
    return F.when(F.length(text) > 0, count.cast("long")).otherwise(F.lit(0).cast("long"))


def text_quality(text: Column) -> Column:
    """A weight from 0.25 to 1: longer texts, up to 1,000 characters, and complete last sentences count more."""
    length = F.coalesce(F.length(text), F.lit(0))
    ends = F.coalesce(F.substring(text, -1, 1).isin(*".!?"), F.lit(False))
    return 0.25 + 0.5 * F.least(length / 1000, F.lit(1.0)) + F.when(ends, 0.25).otherwise(0.0)


def sampling_key(id_col: Column, weight: Column, seed: int) -> Column:
    """An exponential variate of rate `weight`, fixed by id and seed. Smaller keys are taken first."""
    uniform = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / weight


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    Sources in code point order, null last, take the weights in turn and share
    the total size by them. No target exceeds `most` times its source's size;
    what is over is shared again. With sources ordered by the level at which
    they are full, the common level follows from prefix sums.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_level = W.orderBy("full_at", "weight", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    levels = (
        sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("caps", F.sum("cap").over(by_level))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_level))
        .withColumn("full", F.col("caps") + F.col("full_at") * F.col("open_weight") <= F.col("total"))
        .withColumn("spent", F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything))
        .withColumn("sharing", F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)))
    share = (F.col("total") - F.col("spent")) * F.col("weight") / F.nullif(F.col("sharing"), F.lit(0))
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("cap").cast("double")).otherwise(
        F.least(share, F.col("cap").cast("double"))).alias("target"))


def source_cuts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For rows of (source, id, size, key), the rule that fills each source's target.

    (source, source_size, target, epochs, cut): every document is taken
    `epochs` times, those up to the (key, id) of `cut` once more. Sizes are
    summed by key range first, so only a range is ever sorted, not a source.
    """
    banded = sized.withColumn("band", F.floor(RANGES * (1 - F.exp(-F.col("key")))))
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    bands = banded.groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    before = W.partitionBy("source").orderBy("band").rowsBetween(W.unboundedPreceding, -1)
    bands = bands.withColumn("before", F.coalesce(F.sum("band_size").over(before), F.lit(0)))
    bands = bands.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    reached = bands.where("before < rest").withColumn(
        "last", F.row_number().over(W.partitionBy("source").orderBy(F.desc("band"))) == 1)
    edge = reached.where("last").select(F.col("source").alias("s"), F.col("band").alias("b"), "before", "rest")
    inside = banded.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")))
    upto = W.partitionBy("source").orderBy("key", "id").rowsBetween(W.unboundedPreceding, 0)
    inside = inside.withColumn("middle", F.col("before") + F.sum("size").over(upto) - F.col("size") / 2)
    cuts = inside.where("middle <= rest").groupBy(F.col("source").alias("s")).agg(F.max(F.struct("key", "id")).alias("cut"))
    starts = edge.select(F.col("s").alias("e"), (-F.log(1 - F.col("b") / RANGES)).alias("from_key"))
    return (
        plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").join(starts, F.col("source").eqNullSafe(F.col("e")), "left")
        .select("source", "source_size", "target", "epochs", F.coalesce(F.col("cut.key"), F.col("from_key")).alias("cut_key"),
                F.col("cut.id").alias("cut_id")))


def mix_sources(docs: DataFrame, size: Column, weight: Column, source_col: str = "source", id_col: str = "doc_id",
                seed: int = 11) -> DataFrame:
    """Add to each row how often the mix takes it.

    The result has the columns of `docs` and those of MIXED, which replace any
    of the same names. A source comes within half a document of its
    target. Rows repeated with the same id are taken or left together, null
    ids form one such group, and a null source is a source of its own. An
    empty table gives no rows; every run gives the same result.

    A first pass reads id, source, size and key and reduces them to one rule
    per source; the documents then meet those rules alone and keep their place.
    """
    spark = docs.sparkSession
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-1))
    own = {f"own_{i}": c for i, c in enumerate(docs.columns) if c not in MIXED}  # no column of the rules has such a name
    rows = docs.select(*(F.col(c).alias(k) for k, c in own.items()), F.col(source_col).alias("source"), number.alias("id"), size.alias("size"),
                       sampling_key(number, weight, seed).alias("key"))
    folder = run_dir(spark, "source-mix")
    sized = materialize(rows.select("source", "id", "size", "key"), f"{folder}/sizes")
    targets = materialize(source_targets(sized), f"{folder}/targets")
    rules = materialize(source_cuts(sized, targets), f"{folder}/rules").withColumnRenamed("source", "of")
    met = rows.join(rules, F.col("source").eqNullSafe(F.col("of")), "left")
    once_more = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (F.col("id") <= F.col("cut_id")))
    copies = (F.col("epochs") + F.coalesce(once_more, F.lit(False)).cast("int")).cast("int")
    return met.select(*(F.col(k).alias(c) for k, c in own.items()), F.col("size").alias("mix_size"), F.col("source_size").alias("mix_source_size"),
                      F.col("target").alias("mix_target"), copies.alias("mix_copies"))


def source_mix(docs: DataFrame) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), text_quality(F.col("text")).alias("quality"))
    rows = materialize(rows, run_dir(spark, "document-sizes"))
    return mix_sources(rows, F.col("size"), F.col("quality")).select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"))
