import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.functions import lstm_kernel as K
from tickframe.operators import lstm as M


def one_unit():
    p = np.zeros(K.param_count(1))
    W, b, wy, by = K.unpack(p, 1)
    W[:] = 0.5
    wy[:] = 1.0
    return p


def test_one_unit_cell_values():
    x = np.array([[0.9, 0.2, 0.4]])
    assert K.predict(one_unit(), 1, x, True)[0] == pytest.approx(0.079885852, abs=1e-9)
    assert K.predict(one_unit(), 1, x, False)[0] == pytest.approx(0.153465694, abs=1e-9)
    # With the first value skipped, it cannot change the prediction.
    assert K.predict(one_unit(), 1, np.array([[0.1, 0.2, 0.4]]), True)[0] == pytest.approx(0.079885852, abs=1e-9)


def pinned(hidden):
    """Closed-form weights: W[q][r][j] = ((7q+3r+5j) mod 11) / (11 sqrt(H+1)), b = ((3q+2r) mod 7)/7."""
    p = np.zeros(K.param_count(hidden))
    W, b, wy, by = K.unpack(p, hidden)
    for q in range(4):
        for r in range(hidden):
            b[q * hidden + r] = ((3 * q + 2 * r) % 7) / 7
            for j in range(hidden + 1):
                W[q * hidden + r, j] = ((7 * q + 3 * r + 5 * j) % 11) / (11 * np.sqrt(hidden + 1))
    wy[:] = [((r % 5) + 1) / 10 for r in range(hidden)]
    by[0] = 0.1
    return p


@pytest.mark.parametrize("skip", [True, False])
def test_gradient_matches_finite_differences(skip):
    rng = np.random.default_rng(3)
    p = pinned(3)
    x, y = rng.random((6, 5)), rng.random(6)
    _, g = K.loss_and_gradient(p, 3, x, y, skip)
    num = np.zeros_like(p)
    for j in range(len(p)):
        a, b = p.copy(), p.copy()
        a[j] += 1e-6
        b[j] -= 1e-6
        la = 0.5 * np.sum((y - K.predict(a, 3, x, skip)) ** 2)
        lb = 0.5 * np.sum((y - K.predict(b, 3, x, skip)) ** 2)
        num[j] = (la - lb) / 2e-6
    assert np.max(np.abs(num - g)) < 1e-7


def test_sgd_kernels_agree_with_step_by_step_updates():
    rng = np.random.default_rng(4)
    p = K.init_params(3, rng)
    x, y = rng.random((12, 6)), rng.random(12)
    q, losses = p.copy(), np.zeros(2)
    for e in range(2):
        for m in range(12):
            loss, g = K.loss_and_gradient(q, 3, x[m:m + 1], y[m:m + 1], True)
            losses[e] += loss
            q -= 0.1 * g
    single, tl, _ = K.sgd_epochs_single(p, 3, x, y, True, 2, 0.1)
    assert np.allclose(single, q, atol=1e-13) and np.allclose(tl, losses, atol=1e-13)
    other = K.init_params(3, rng)
    batched, btl, _ = K.sgd_epochs(np.stack([p, other]), 3, np.stack([x, x]), np.stack([y, y]),
                                   np.array([12, 7]), True, 2, 0.1)
    assert np.allclose(batched[0], q, atol=1e-13)
    alone, _, _ = K.sgd_epochs_single(other, 3, x[:7], y[:7], True, 2, 0.1)
    assert np.allclose(batched[1], alone, atol=1e-13)


def windows_df(spark, n=30, L=4, key=False):
    rng = np.random.default_rng(5)
    rows = []
    for s in (["A", "B"] if key else [None]):
        for i in range(n):
            rows.append(((s,) if key else ()) + ("train" if i < n - 6 else "test", i,
                                                 rng.random(L).tolist(), float(rng.random()), L))
    schema = ("symbol string, " if key else "") + "split string, pos long, x array<double>, y double, window int"
    return spark.createDataFrame(rows, schema), rows


def test_usable_models_reject_bad_parameter_counts(spark):
    good = pinned(3).tolist()
    df = spark.createDataFrame([(1, 3, 4, True, good), (2, 3, 4, True, good[:-1])],
                               "model_id long, hidden int, window int, skip_first boolean, params array<double>")
    assert [r.model_id for r in M.usable_models(df).collect()] == [1]


def test_spark_scores_and_gradient_match_numpy(spark):
    w, rows = windows_df(spark)
    models = {7: (3, 4, True, pinned(3))}
    got = {r.pos: r.prediction for r in M.score(w, models).collect()}
    x = np.array([r[2] for r in rows])
    want = K.predict(pinned(3), 3, x, True)
    assert np.allclose([got[i] for i in range(len(rows))], want, atol=1e-12)
    train = w.where(F.col("split") == "train")
    g = {r.param: r.gradient for r in M.gradient(train, models).collect()}
    _, gw = K.loss_and_gradient(pinned(3), 3, x[:24], np.array([r[3] for r in rows[:24]]), True)
    assert np.allclose([g[j] for j in range(len(gw))], gw, atol=1e-10)


def test_training_lanes_match_kernel(spark):
    w, rows = windows_df(spark, key=True)
    start = {0: (3, 4, True, pinned(3), None)}
    trained = {r.symbol: r for r in M.train(w.withColumn("model_id", F.lit(0).cast("long")), ["symbol"],
                                            ["model_id", "symbol"], start, 3, 0.05).collect()}
    for s in ("A", "B"):
        lane = [r for r in rows if r[0] == s]
        x = np.array([r[3] for r in lane[:24]])
        y = np.array([r[4] for r in lane[:24]])
        xv = np.array([r[3] for r in lane[24:]])
        yv = np.array([r[4] for r in lane[24:]])
        p, tl, vl = K.sgd_epochs_single(pinned(3), 3, x, y, True, 3, 0.05, xv, yv)
        assert np.allclose(trained[s].params, p, atol=1e-12)
        assert np.allclose(trained[s].train_loss, tl, atol=1e-12)
        assert np.allclose(trained[s].valid_loss, vl, atol=1e-12)


def test_new_models_learn_a_sine(spark):
    t = np.arange(300)
    v = (np.sin(2 * np.pi * t / 50) + 1) / 2
    rows = [("train" if i < 240 else "test", int(i), v[i:i + 10].tolist(), float(v[i + 10]), 10)
            for i in range(290) if (i + 10 < 240) or i >= 240]
    w = spark.createDataFrame(rows, "split string, pos long, x array<double>, y double, window int")
    start = {0: (4, 10, True, None, 11)}
    r = M.train(w.withColumn("model_id", F.lit(0).cast("long")), [], ["model_id"], start, 30, 0.1).collect()[0]
    assert r.train_loss[-1] < r.train_loss[0]
    x = np.array([row[2] for row in rows if row[0] == "train"])
    y = np.array([row[3] for row in rows if row[0] == "train"])
    rmse = np.sqrt(np.mean((y - K.predict(np.array(r.params), 4, x, True)) ** 2))
    assert rmse < np.sqrt(np.mean((y - y.mean()) ** 2))


def test_sharded_training_with_one_shard_is_sequential_sgd(spark):
    w, rows = windows_df(spark, n=20)
    start = (3, 4, True, pinned(3), None)
    got = M.train_in_shards(w.withColumn("shard", F.lit(0)), start, 3, 0.05).orderBy("epoch").collect()
    x = np.array([row[2] for row in rows[:14]])
    y = np.array([row[3] for row in rows[:14]])
    xv = np.array([row[2] for row in rows[14:]])
    yv = np.array([row[3] for row in rows[14:]])
    p, tl, vl = K.sgd_epochs_single(pinned(3), 3, x, y, True, 3, 0.05, xv, yv)
    assert [r.epoch for r in got] == [0, 1, 2, 3]
    assert np.allclose(got[0].params, pinned(3)) and got[0].train_loss is None
    assert got[0].valid_loss == pytest.approx(0.5 * np.sum((yv - K.predict(pinned(3), 3, xv, True)) ** 2))
    assert np.allclose(got[3].params, p, atol=1e-12)
    assert np.allclose([r.train_loss for r in got[1:]], tl, atol=1e-12)
    assert np.allclose([r.valid_loss for r in got[1:]], vl, atol=1e-12)


def test_sharded_training_averages_shard_models(spark):
    w, rows = windows_df(spark, n=20)
    start = (3, 4, True, pinned(3), None)
    train = w.where("split = 'train'").withColumn("shard", (F.col("pos") >= 5).cast("int"))
    got = M.train_in_shards(train, start, 1, 0.05).orderBy("epoch").collect()[-1]
    x = np.array([row[2] for row in rows[:14]])
    y = np.array([row[3] for row in rows[:14]])
    a, _, _ = K.sgd_epochs_single(pinned(3), 3, x[:5], y[:5], True, 1, 0.05)
    b, _, _ = K.sgd_epochs_single(pinned(3), 3, x[5:], y[5:], True, 1, 0.05)
    assert np.allclose(got.params, (5 * a + 9 * b) / 14, atol=1e-12)
    assert got.valid_loss is None
    assert M.train_in_shards(train.limit(0), start, 1, 0.05).collect() == []


def test_sharded_training_in_groups_follows_their_mean_gradient(spark):
    w, rows = windows_df(spark, n=20)
    train = w.where("split = 'train'").withColumn("shard", (F.col("pos") >= 5).cast("int"))
    got = M.train_in_shards(train, (3, 4, True, pinned(3), None), 1, 0.05, group=4).orderBy("epoch").collect()[-1]
    x, y = np.array([row[2] for row in rows[:14]]), np.array([row[3] for row in rows[:14]])
    ends, loss = [], 0.0
    for groups in ((range(0, 4), range(4, 5)), (range(5, 9), range(9, 13), range(13, 14))):
        p = pinned(3)
        for group in groups:
            each = [K.loss_and_gradient(p, 3, x[[i]], y[[i]], True) for i in group]
            loss += sum(e[0] for e in each)
            p = p - 0.05 * np.mean([e[1] for e in each], axis=0)
        ends.append(p)
    assert np.allclose(got.params, (5 * ends[0] + 9 * ends[1]) / 14, atol=1e-12)
    assert got.train_loss == pytest.approx(loss)


def test_predictions_do_not_depend_on_how_many_windows_are_given():
    x = np.random.default_rng(3).random((1100, 6))
    for skip in (True, False):
        alone = [K.predict(pinned(3), 3, x[[i]], skip)[0] for i in (0, 511, 512, 1099)]
        assert np.allclose(K.predict(pinned(3), 3, x, skip)[[0, 511, 512, 1099]], alone, atol=1e-12)
    assert len(K.predict(pinned(3), 3, x[:0], True)) == 0


def test_batched_training_with_closed_gates_equals_that_of_each_lane():
    rng = np.random.default_rng(8)
    p = np.stack([K.init_params(3, rng) for _ in range(2)])
    p[0, 48:60] = -2000.0
    x, y = rng.random((2, 7, 5)), rng.random((2, 7))
    with np.errstate(all="raise", under="ignore"):
        after, loss, _ = K.sgd_epochs(p, 3, x, y, np.array([7, 7]), True, 3, 0.1)
    for b in range(2):
        alone, alone_loss, _ = K.sgd_epochs_single(p[b], 3, x[b], y[b], True, 3, 0.1)
        assert np.allclose(after[b], alone, rtol=0, atol=1e-11) and np.allclose(loss[:, b], alone_loss)
