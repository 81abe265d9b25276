"""Up/down direction classification of daily series by nearest neighbours.

A day is labelled up when its mean close is at least its mean open. Its
neighbours are the k train days with the closest mean open; their majority
vote (a tie is up) predicts its label. Test days and train days are both
scored against the train days, train days possibly matching themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import knn as K
from tickframe.operators import quotes as Q
from tickframe.operators import series as S
from tickframe.operators.strategy import strategy_returns
from tickframe.plans.daily import load_current_bars, series_by_symbol, series_of_all
from tickframe.session import materialize, reuse, run_dir
from tickframe.sources.tables import read_run_settings, table_path

# Largest parameter table joined to every series row by broadcast.
MAX_SETTINGS = 10_000


def labelled_split(series: DataFrame, keys=(), test_size=0.2, seed=23) -> DataFrame:
    """Series rows with their label and hash split; the one series of all symbols is checkpointed for reuse."""
    d = S.random_split(S.direction_labels(series, keys), keys, test_size, seed)
    return d if keys else reuse(d)


def _lists(d: DataFrame, keys, k, method: str) -> DataFrame:
    """The k nearest train days of every day of keyed series, as lists."""
    return K.nearest_lists(d, keys, k, carry=["split", "label"], train_carry=["label"], exact=method == "exact")


def neighbors(d: DataFrame, keys=(), k=7, method: str = "exact") -> DataFrame:
    """The k nearest train days of every day of a labelled, split series."""
    if keys and method != "euclidean":
        return K.listed_neighbors(_lists(d, keys, k, method), keys, carry=["split", "label"])
    d = reuse(d) if keys else d
    train = d.where(F.col("split") == "train")
    search = {"exact": K.knn_1d, "euclidean": K.knn_euclidean, "rank_window": K.knn_rank_window}[method]
    return search(d, train, keys, k, carry=["split", "label"], train_carry=["label"])


def predictions(d: DataFrame, keys=(), k=7, method: str = "exact") -> DataFrame:
    """Vote of each day's neighbours, with its split and own label."""
    found = _lists(d, keys, k, method) if keys and method != "euclidean" else neighbors(d, keys, k, method)
    return K.knn_vote(found, keys, carry=["split", "label"])


def score(series: DataFrame, keys=(), k=7, test_size=0.2, seed=23, method="exact") -> DataFrame:
    """Accuracy per (keys, split) of the direction vote."""
    d = labelled_split(series, keys, test_size, seed)
    return K.accuracy(predictions(d, keys, k, method), [*keys, "split"])


def open_pair_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test day with every train day and the distance of their opens."""
    d = labelled_split(series_of_all(spark, data_dir))
    pairs = K.pair_distance(d.where(F.col("split") == "test"), d.where(F.col("split") == "train"))
    return pairs.select("date", "train_date", F.col("distance").cast("double").alias("distance"))


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's seven nearest train days by mean open, nearest first."""
    nb = neighbors(labelled_split(series_of_all(spark, data_dir)))
    return nb.select("date", "rank", "split", "neighbor_date", F.col("distance").cast("double"))


def knn_neighbors_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's seven nearest train days of the same symbol."""
    keys = ["symbol"]
    nb = neighbors(labelled_split(series_by_symbol(spark, data_dir), keys), keys)
    return nb.select("symbol", "date", "rank", "split", "neighbor_date", F.col("distance").cast("double"))


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's predicted direction by the vote of its seven nearest train days."""
    p = predictions(labelled_split(series_of_all(spark, data_dir)))
    return p.select("date", "split", "label", "neighbors", "up_votes", "prediction")


def knn_predictions_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily direction predicted within the symbol."""
    keys = ["symbol"]
    p = predictions(labelled_split(series_by_symbol(spark, data_dir), keys), keys)
    return p.select("symbol", "date", "split", "label", "neighbors", "up_votes", "prediction")


def direction_knn_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the seven-nearest-days vote on test and train days, written as a table."""
    acc = score(series_of_all(spark, data_dir))
    return materialize(acc, os.path.join(run_dir(spark, "direction_knn_accuracy", out_dir), "accuracy"))


def direction_knn_accuracy_by_symbol(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Per-symbol accuracy of the vote, written as a table."""
    acc = score(series_by_symbol(spark, data_dir), ["symbol"])
    return materialize(acc, os.path.join(run_dir(spark, "direction_knn_accuracy_by_symbol", out_dir), "accuracy"))


def direction_knn_accuracy_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the vote on the daily series built from current vendor bars."""
    return score(Q.series_from_bars(load_current_bars(spark, data_dir)))


def knn_direction_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy when neighbours are found by all four mean prices."""
    return score(series_of_all(spark, data_dir), method="euclidean")


def knn_neighbors_all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's seven nearest train days by all four mean prices, nearest first."""
    nb = neighbors(labelled_split(series_of_all(spark, data_dir)), method="euclidean")
    return nb.select("date", "rank", "split", "neighbor_date", "distance")


def direction_walk_forward_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per symbol when each day is predicted from the symbol's earlier days alone."""
    labelled = S.direction_labels(series_by_symbol(spark, data_dir), ["symbol"])
    return K.walk_forward(labelled, "symbol")


def direction_strategy_returns_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each symbol would have earned by buying at the open of days predicted up, next to buying at every open."""
    return strategy_returns(S.direction_labels(series_by_symbol(spark, data_dir), ["symbol"]), "symbol")


def approx_knn_direction_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol accuracy with the cheaper rank-window neighbour search."""
    return score(series_by_symbol(spark, data_dir), ["symbol"], method="rank_window")


def usable_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored settings a neighbour vote can use (k >= 1), checked small enough to broadcast."""
    s = read_run_settings(spark, table_path(data_dir, "run_settings"))
    s = s.where(F.col("k") >= 1).select("setting_id", "k", "test_size", "split_seed")
    n = s.count()
    if n > MAX_SETTINGS:
        raise ValueError(f"{n} settings exceed the sweep limit of {MAX_SETTINGS}")
    return F.broadcast(s)


def _sweep(series: DataFrame, settings: DataFrame, keys) -> DataFrame:
    if keys:
        # All settings of a series then stay in the task that holds it.
        series = series.repartition(*keys)
    swept = series.crossJoin(settings)
    skeys = ["setting_id", *keys]
    d = labelled_split(swept, skeys, F.col("test_size"), F.col("split_seed"))
    p = predictions(d, skeys, k="k")
    p = p.join(settings.select("setting_id", "k"), "setting_id")
    return K.accuracy(p, ["setting_id", *keys, "k", "split"])


def knn_accuracy_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direction vote of the daily series run once per stored setting."""
    acc = _sweep(series_of_all(spark, data_dir), usable_settings(spark, data_dir), [])
    return acc.select("setting_id", F.col("k").cast("int"), "split", "correct", "incorrect", "total", "accuracy")


def knn_accuracy_by_symbol_and_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol direction vote run once per stored setting."""
    acc = _sweep(series_by_symbol(spark, data_dir), usable_settings(spark, data_dir), ["symbol"])
    return acc.select(
        "setting_id", "symbol", F.col("k").cast("int"), "split", "correct", "incorrect", "total", "accuracy"
    )
