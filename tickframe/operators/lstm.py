"""LSTM forecasters over window tables: scoring, gradients and training.

Models are rows `(model_id, hidden, window, skip_first, params)`. The model
table is a small parameter table: its size is checked, then it is shipped to
the Python workers as a broadcast variable, so window rows only carry a model
id. Scoring and gradients run on Arrow batches (`mapInArrow`), vectorised
over windows; training runs one task per group of independent lanes (one
lane per model and series), placed by an identity partitioner, or one
job per epoch for a single model trained in shards.

Training is sequential per lane: every epoch visits the lane's train windows
in position order with one exact-gradient step per window. A lane holds one
series' windows, whose number is bounded by the trading calendar, so a group
of lanes is a bounded amount of data whatever the size of the landed tables.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions import lstm_kernel as K
from tickframe.session import reuse, ship_package

# Largest model table shipped to the workers.
MAX_MODELS = 10_000
# Largest number of training lanes batched in one group.
LANES_PER_GROUP = 128


def usable_models(models: DataFrame) -> DataFrame:
    """Models whose parameter count matches their hidden size; others are rejected."""
    h = F.col("hidden")
    need = h * (h + 2) * 4 + h + 1
    return models.where(
        (h >= 1) & (F.col("window") >= 1) & F.col("params").isNotNull() & (F.size("params") == need)
    )


def collect_models(models: DataFrame) -> dict:
    """Usable models as {model_id: (hidden, window, skip_first, params)}, size checked."""
    rows = usable_models(models).select("model_id", "hidden", "window", "skip_first", "params")
    n = rows.count()
    if n > MAX_MODELS:
        raise ValueError(f"{n} models exceed the limit of {MAX_MODELS} shipped to workers")
    return {
        int(r.model_id): (int(r.hidden), int(r.window), bool(r.skip_first), np.asarray(r.params, dtype=np.float64))
        for r in rows.collect()
    }


def model_keys(spark, models: dict) -> DataFrame:
    """A small DataFrame of (model_id, window) for joining windows to models."""
    data = [(mid, m[1]) for mid, m in sorted(models.items())]
    return spark.createDataFrame(data, "model_id long, window int")


def _spread(df: DataFrame) -> DataFrame:
    """Even partitions, one per core or more, before NumPy-heavy work."""
    return df.repartition(_tasks(df.sparkSession))


def _tasks(spark) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _stack(xs) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in xs]) if len(xs) else np.zeros((0, 0))


def _by_length(models: dict) -> dict:
    out: dict = {}
    for mid, m in sorted(models.items()):
        out.setdefault(m[1], []).append((mid, m))
    return out


def score(windows: DataFrame, models: dict, keys: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Predictions of every model for every window of its length.

    `windows` holds keys, split, pos, x, y and `window` (its length). Each
    window crosses to Python once; every model of its length scores it there.
    Returns model_id, keys, split, pos, y, the columns `carry`, prediction.
    """
    spark = windows.sparkSession
    ship_package(spark)
    bmodels = spark.sparkContext.broadcast(_by_length(models))
    cols = [*keys, "split", "pos", "x", "y", "window", *carry]
    key_fields = [windows.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField("model_id", T.LongType()), *key_fields,
         T.StructField("split", T.StringType()), T.StructField("pos", T.LongType()),
         T.StructField("y", T.DoubleType()), *[windows.schema[c] for c in carry], T.StructField("prediction", T.DoubleType())]
    )
    names = [f.name for f in schema.fields]

    def run(batches):
        import pyarrow as pa

        by_len = bmodels.value
        for rb in batches:
            win = rb.column("window").to_numpy(zero_copy_only=False)
            for length in np.unique(win):
                ms = by_len.get(int(length), [])
                if not ms:
                    continue
                sub = rb.filter(pa.array(win == length))
                x = _matrix(sub.column("x"), sub.num_rows, int(length))
                rest = [sub.column(c) for c in (*keys, "split", "pos", "y", *carry)]
                for mid, (hidden, _, skip, params) in ms:
                    pred = K.predict(params, hidden, x, skip)
                    ids = pa.array(np.full(sub.num_rows, mid, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays([ids, *rest, pa.array(pred)], names=names)

    return _spread(windows.select(*cols)).mapInArrow(run, schema)


def _matrix(lists, rows: int, width: int) -> np.ndarray:
    """An Arrow list column of equal-length float lists as a (rows, width) array."""
    return np.asarray(lists.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(rows, width)


def gradient(windows: DataFrame, models: dict, keys: Sequence[str] = ()) -> DataFrame:
    """Exact gradient of sum((y - prediction)^2) / 2 per model (and series).

    Each Arrow batch emits partial gradient vectors per (model, series); the
    vectors are exploded by parameter index and summed. Returns model_id,
    keys, param, gradient.
    """
    spark = windows.sparkSession
    ship_package(spark)
    bmodels = spark.sparkContext.broadcast(_by_length(models))
    key_fields = [windows.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField("model_id", T.LongType()), *key_fields,
         T.StructField("grad", T.ArrayType(T.DoubleType()))]
    )
    group_cols = ["model_id", *keys]
    names = [f.name for f in schema.fields]
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        import pyarrow as pa

        by_len = bmodels.value
        for rb in batches:
            index = pd.DataFrame({c: rb.column(c).to_numpy(zero_copy_only=False) for c in (*keys, "window")})
            out = {n: [] for n in names}
            for gkey, idx in index.groupby([*keys, "window"], sort=False).indices.items():
                gkey = gkey if isinstance(gkey, tuple) else (gkey,)
                ms = by_len.get(int(gkey[-1]), [])
                if not ms:
                    continue
                sub = rb.take(pa.array(idx))
                x = _matrix(sub.column("x"), sub.num_rows, int(gkey[-1]))
                y = np.asarray(sub.column("y").to_numpy(zero_copy_only=False), dtype=np.float64)
                for mid, (hidden, _, skip, params) in ms:
                    _, g = K.loss_and_gradient(params, hidden, x, y, skip)
                    out["model_id"].append(mid)
                    for k, v in zip(keys, gkey[:-1]):
                        out[k].append(v)
                    out["grad"].append(g)
            if out["model_id"]:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    src = windows.select(*keys, "window", "x", "y")
    if keys:
        # Whole series per batch: one vectorised gradient per series and model.
        src = src.repartition(_tasks(spark), *keys).sortWithinPartitions(*keys, "window")
    else:
        src = _spread(src)
    partial = src.mapInArrow(run, schema)
    return (
        partial.select(*group_cols, F.posexplode("grad").alias("param", "g"))
        .groupBy(*group_cols, "param")
        .agg(F.sum("g").alias("gradient"))
        .select(*group_cols, F.col("param").cast("int"), "gradient")
    )


def lane_seed(seed: int, key) -> list[int]:
    """Seed words of a lane's generator: the run seed and a stable hash of its key."""
    text = "\x1f".join("" if k is None else str(k) for k in key)
    return [int(seed) & 0xFFFFFFFF, zlib.crc32(text.encode("utf-8"))]


def _lane_arrays(part: pd.DataFrame, split: str):
    sub = part[part["split"] == split].sort_values("pos")
    return _stack(list(sub["x"])), sub["y"].to_numpy(dtype=np.float64)


def train(
    windows: DataFrame,
    keys: Sequence[str],
    lane_cols: Sequence[str],
    start,
    epochs,
    rate,
    skip_first: bool = True,
) -> DataFrame:
    """Per-window SGD for every lane (a distinct value of `lane_cols`).

    `windows` holds the lane columns, split, pos, x and y. The first lane
    column names the model (a stored model or a setting); `start` maps its
    value to (hidden, window, skip_first, params, seed). With params None,
    each lane draws fresh weights from `lane_seed(seed, lane key)`. `epochs`
    and `rate` are numbers or dicts keyed like `start`. Lanes of one model are
    cut into groups of about equal work, of `LANES_PER_GROUP` lanes at most,
    and the lanes of a group train together in one batched kernel call.

    Returns the lane columns, hidden, window, skip_first, params, and the
    arrays train_loss and valid_loss over epochs.
    """
    spark = windows.sparkSession
    ship_package(spark)
    bstart = spark.sparkContext.broadcast(start)
    first = lane_cols[0]
    rest = [c for c in lane_cols[1:]]
    # Lanes of one model with similar window counts train in one batch, which
    # shares NumPy calls and wastes few masked steps. Every model is cut into
    # groups of about equal work, as much as one core's share of everything.
    lanes = windows.where(F.col("split") == "train").groupBy(*lane_cols).agg(F.count(F.lit(1)).alias("_nw"))
    cost = lambda model: (start[model][0] + 8) * start[model][1]  # of one window; a step has a share that its units don't change
    work = {r[0]: (r[1] * cost(r[0]), r[2]) for r in lanes.groupBy(first).agg(F.sum("_nw"), F.count("*")).collect()}
    share = max(sum(w for w, _ in work.values()) / max(1, spark.sparkContext.defaultParallelism), 1)
    parts = {m: max(1, round(w / share), -(-n // LANES_PER_GROUP)) for m, (w, n) in work.items()}
    by_work = Window.partitionBy(first).orderBy(F.col("_nw").desc(), *[F.col(c) for c in rest])
    before = F.sum("_nw").over(by_work.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_nw")
    part_of = F.create_map(*[F.lit(x) for item in parts.items() for x in item]) if parts else F.create_map(F.lit(0), F.lit(1))
    in_order = F.floor(before * part_of[F.col(first)] / F.sum("_nw").over(Window.partitionBy(first)))
    full = F.floor((F.row_number().over(by_work) - 1) / LANES_PER_GROUP)  # short series come many at a time
    lanes = lanes.withColumn("_group", (in_order * (1 << 32) + full).cast("long"))
    # Each group gets a dense id and a task of its own: an identity
    # partitioner places group g in partition g, so no two groups share a
    # task however few rows they have. The largest ones start first.
    sizes = lanes.groupBy(first, "_group").agg(F.sum("_nw")).collect()
    groups = [(r[0], r[1]) for r in sorted(sizes, key=lambda r: (-r[2] * cost(r[0]), r[0], r[1]))]
    gid_schema = T.StructType([windows.schema[first], T.StructField("_group", T.LongType()),
                               T.StructField("_gid", T.IntegerType())])
    gids = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(groups)], gid_schema)
    lanes = lanes.join(F.broadcast(gids), [first, "_group"]).select(*lane_cols, "_gid")
    data = windows.join(lanes, list(lane_cols)).select(*lane_cols, "split", "pos", "x", "y", "_gid")
    n_groups = max(1, len(groups))
    fields = [windows.schema[c] for c in lane_cols]
    schema = T.StructType(
        [*fields,
         T.StructField("hidden", T.IntegerType()), T.StructField("window", T.IntegerType()),
         T.StructField("skip_first", T.BooleanType()),
         T.StructField("params", T.ArrayType(T.DoubleType())),
         T.StructField("train_loss", T.ArrayType(T.DoubleType())),
         T.StructField("valid_loss", T.ArrayType(T.DoubleType()))]
    )
    ep_of = (lambda k: epochs[k]) if isinstance(epochs, dict) else (lambda k: epochs)
    rate_of = (lambda k: rate[k]) if isinstance(rate, dict) else (lambda k: rate)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        st = bstart.value
        mkey = pdf[first].iloc[0]
        hidden, window, skip, params, seed = st[mkey.item() if hasattr(mkey, "item") else mkey]
        n_ep, lr = int(ep_of(mkey)), float(rate_of(mkey))
        lane_keys, P, xs, ys, xv, yv = [], [], [], [], [], []
        for lk, part in pdf.groupby(list(lane_cols), sort=True):
            lk = lk if isinstance(lk, tuple) else (lk,)
            x, y = _lane_arrays(part, "train")
            if len(y) == 0:
                continue
            a, b = _lane_arrays(part, "test")
            p0 = (np.asarray(params, dtype=np.float64) if params is not None
                  else K.init_params(hidden, np.random.default_rng(lane_seed(seed, lk[1:] or lk))))
            lane_keys.append(lk)
            P.append(p0)
            xs.append(x)
            ys.append(y)
            xv.append(a)
            yv.append(b)
        if not lane_keys:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        if len(lane_keys) == 1:
            p, tl, vl = K.sgd_epochs_single(
                P[0], hidden, xs[0], ys[0], skip, n_ep, lr,
                xv[0] if len(yv[0]) else None, yv[0] if len(yv[0]) else None,
            )
            Ps, TL, VL = p[None, :], tl[:, None], vl[:, None]
        else:
            m = max(len(y) for y in ys)
            mv = max(len(y) for y in yv)
            B, L = len(lane_keys), window
            X = np.zeros((B, m, L))
            Y = np.zeros((B, m))
            XV = np.zeros((B, max(mv, 1), L))
            YV = np.zeros((B, max(mv, 1)))
            for b in range(B):
                X[b, : len(ys[b])] = xs[b]
                Y[b, : len(ys[b])] = ys[b]
                if len(yv[b]):
                    XV[b, : len(yv[b])] = xv[b]
                    YV[b, : len(yv[b])] = yv[b]
            Ps, TL, VL = K.sgd_epochs(
                np.stack(P), hidden, X, Y, np.array([len(y) for y in ys]), skip, n_ep, lr,
                XV, YV, np.array([len(y) for y in yv]),
            )
        out = []
        for b, lk in enumerate(lane_keys):
            vl = [None if np.isnan(v) else float(v) for v in VL[:, b]]
            out.append((*lk, hidden, window, skip, Ps[b].tolist(), TL[:, b].tolist(), vl))
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    cols = data.columns
    names = [f.name for f in schema.fields]

    def run_partition(items):
        rows = [r for _, r in items]
        if not rows:
            return
        pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols)
        for _, part in pdf.groupby("_gid", sort=True):
            out = run(part.drop(columns=["_gid"]))
            for rec in out[names].itertuples(index=False, name=None):
                yield rec

    placed = data.rdd.map(lambda r: (r["_gid"], r)).partitionBy(n_groups, lambda g: int(g))
    return spark.createDataFrame(placed.mapPartitions(run_partition), schema)


def loss_rows(trained: DataFrame, lane_cols: Sequence[str]) -> DataFrame:
    """Per-epoch train and held-out loss rows (epoch from 1) of a training result."""
    return trained.select(
        *lane_cols, F.posexplode(F.arrays_zip("train_loss", "valid_loss")).alias("_e", "_l")
    ).select(
        *lane_cols,
        (F.col("_e") + 1).cast("int").alias("epoch"),
        F.col("_l.train_loss").alias("train_loss"),
        F.col("_l.valid_loss").alias("valid_loss"),
    )


def train_in_shards(windows: DataFrame, start: tuple, epochs: int, rate: float, lane_key=(0,), group: int = 1) -> DataFrame:
    """Train one model over the cluster, averaging the shards' weights after every epoch.

    `windows` holds split, shard, pos, x and y. Every epoch each shard starts
    from the same weights and makes one exact-gradient step per train window,
    in order of pos; the mean of the shards' weights, by their window counts,
    goes on (iterative parameter mixing; McDonald, Hall and Mann, 2010). With
    `group`, a step follows the mean gradient of that many windows, which takes
    a third of the time per window.

    `start` is (hidden, window, skip_first, params or None, seed). Returns a
    row per epoch from 0, the initial weights: epoch, train_loss (each window's
    loss before its step; null at 0), valid_loss (over the test windows; null
    without any) and params. Without train windows there are no rows.

    The shards are laid out once on shared storage. An epoch is a Spark job of
    its own that returns one weight vector per task, so a lost executor costs
    part of an epoch, and the number of tasks changes the result by rounding only.
    """
    spark = windows.sparkSession
    ship_package(spark)
    hidden, window, skip, params, seed = start
    in_order = F.sort_array(F.collect_list(F.struct("pos", "x", "y")))
    shards = windows.groupBy("split", "shard").agg(in_order.alias("w")).select(
        "split", "shard", F.flatten(F.transform("w", lambda w: w["x"])).alias("x"), F.transform("w", lambda w: w["y"]).alias("y"))
    # Ranges share out few large shards more evenly than hashes do.
    shards = reuse(shards.repartitionByRange(spark.sparkContext.defaultParallelism, "shard", "split"))

    def pass_over(p: np.ndarray, learn: bool) -> tuple:
        """Weights summed by window count, train windows, train loss, test windows and the test loss of `p`."""

        def run(batches):
            import pyarrow as pa

            total, trained, loss, tested, held = np.zeros(len(p)), 0, 0.0, 0, 0.0
            for rb in batches:
                lanes = []
                for split, x, y in zip(rb.column("split").to_pylist(), rb.column("x"), rb.column("y")):
                    y = y.values.to_numpy(zero_copy_only=False)
                    x = x.values.to_numpy(zero_copy_only=False).reshape(len(y), window)
                    if split == "train":
                        lanes.append((x, y))
                    else:
                        tested += len(y)
                        held += 0.5 * float(np.sum((y - K.predict(p, hidden, x, skip)) ** 2))
                if not learn:
                    continue
                if group > 1:
                    for x, y in lanes:
                        after, before = K.descend(p, hidden, x, y, skip, rate, group)
                        total += len(y) * after
                        trained += len(y)
                        loss += before
                    continue
                for at in range(0, len(lanes), LANES_PER_GROUP):
                    batch = lanes[at : at + LANES_PER_GROUP]
                    counts = np.array([len(y) for _, y in batch])
                    xs, ys = np.zeros((len(batch), counts.max(), window)), np.zeros((len(batch), counts.max()))
                    for b, (x, y) in enumerate(batch):
                        xs[b, : len(y)], ys[b, : len(y)] = x, y
                    after, losses, _ = K.sgd_epochs(np.tile(p, (len(batch), 1)), hidden, xs, ys, counts, skip, 1, rate)
                    total += counts @ after
                    trained += int(counts.sum())
                    loss += float(losses.sum())
            yield pa.RecordBatch.from_pydict(
                {"total": [total.tolist()], "trained": [trained], "loss": [loss], "tested": [tested], "held": [held]})

        parts = shards.mapInArrow(run, "total array<double>, trained long, loss double, tested long, held double").collect()
        return sum(np.array(r.total) for r in parts), *(sum(r[k] for r in parts) for k in range(1, 5))

    p = (np.asarray(params, dtype=np.float64) if params is not None
         else K.init_params(hidden, np.random.default_rng(lane_seed(seed, lane_key))))
    history: list[tuple] = []
    train_loss = None
    if not shards.where(F.col("split") == "train").isEmpty():
        for epoch in range(epochs + 1):
            total, trained, loss, tested, held = pass_over(p, epoch < epochs)
            history.append((epoch, train_loss, held if tested else None, p.tolist()))
            if epoch < epochs:
                p, train_loss = total / trained, loss
    return spark.createDataFrame(history, "epoch int, train_loss double, valid_loss double, params array<double>")
