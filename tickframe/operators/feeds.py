"""How reliable each feed of prices is, judged by its agreement with the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["symbol", "date"]


def solve_weights(groups: list[tuple[list[str], int, np.ndarray]], feeds: list[str], least: float = 1e-12) -> dict[str, float]:
    """Weights of feeds from (feeds of a group, its symbol-dates, summed products of their log prices).

    A weight is proportional to 1 / (e + m + `least`): e is the feed's mean
    squared distance from the agreed log price, m the mean e of all feeds that
    can be compared, which stands in for the e of the others. Agreed prices
    depend on the weights in turn; both are repeated from equal weights until
    they no longer change.
    """
    place = {f: i for i, f in enumerate(feeds)}
    groups = [(np.array([place[f] for f in names]), n, products) for names, n, products in groups]
    seen = np.zeros(len(feeds))
    for at, n, _ in groups:
        seen[at] += n
    w = np.full(len(feeds), 1 / max(len(feeds), 1))
    for _ in range(10_000):
        off = np.zeros(len(feeds))
        for at, _, products in groups:
            u = w[at] / w[at].sum()
            off[at] += np.maximum(np.diag(products) - 2 * products @ u + u @ products @ u, 0)
        known = seen > 0
        e = np.where(known, off / np.maximum(seen, 1), 0)
        m = e[known].mean() if known.any() else 0.0
        new = 1 / (np.where(known, e, m) + m + least)
        new /= new.sum()
        if np.abs(new - w).max() < 1e-15:
            break
        w = new
    return dict(zip(feeds, w.tolist()))


def feed_closes(quotes: DataFrame) -> DataFrame:
    """Mean close per symbol, date and feed of typed quotes with `source`; prices that are not positive don't count."""
    return quotes.where("symbol is not null and date is not null and close > 0").groupBy(*KEYS, "source").agg(F.avg("close").alias("feed_close"))


def feed_weights(closes: DataFrame) -> DataFrame:
    """One row per feed with its weight; weights sum to 1.

    All that weights depend on is, for each set of feeds that met on a
    symbol-date, the summed products of their log prices. Spark sums these in
    one pass; the rounds run on a row per set and pair of feeds.
    """
    spark = closes.sparkSession
    met = closes.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("source", F.ln("feed_close").alias("p")))).alias("f")).where("size(f) > 1")
    off = F.transform("f.p", lambda p: p - F.col("f")[0]["p"])
    first = met.select(F.col("f.source").alias("feeds"), off.alias("d")).select("feeds", "d", F.posexplode("d").alias("i", "di"))
    pairs = first.select("feeds", "i", "di", F.posexplode("d").alias("j", "dj")).where("i <= j")
    sums = pairs.groupBy("feeds", "i", "j").agg(F.sum(F.col("di") * F.col("dj")).alias("s"), F.count("*").alias("n")).collect()
    groups: dict[tuple, tuple] = {}
    for r in sums:
        names = tuple(r.feeds)
        products = groups.setdefault(names, (list(names), r.n, np.zeros((len(names), len(names)))))[2]
        products[r.i, r.j] = products[r.j, r.i] = r.s
    feeds = sorted(r[0] for r in closes.select("source").distinct().collect())
    weights = solve_weights([groups[k] for k in sorted(groups)], feeds)
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def agreed_closes(closes: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the weight of each feed and the weighted geometric mean of the closes of a symbol-date."""
    day = Window.partitionBy(*KEYS)
    agreed = F.exp(F.sum(F.col("weight") * F.ln("feed_close")).over(day) / F.sum("weight").over(day))
    return closes.join(weights, "source").select(*KEYS, "source", "feed_close", agreed.alias("agreed_close"), "weight")
