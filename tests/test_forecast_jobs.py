"""Losses, charts and the forecast pipeline, with values worked out by hand or in plain NumPy."""

import datetime
import glob

import numpy as np
import pytest

from tickframe.functions import lstm_kernel as K
from tickframe.operators import lstm as M


def test_loss_history_has_a_row_per_epoch(spark):
    trained = spark.createDataFrame([("a", [3.0, 1.0], [4.0, 2.0]), ("b", [5.0], [None])], "symbol string, train_loss array<double>, valid_loss array<double>")
    got = sorted(map(tuple, M.loss_rows(trained, ["symbol"]).collect()))
    assert got == [("a", 1, 3.0, 4.0), ("a", 2, 1.0, 2.0), ("b", 1, 5.0, None)]


def test_lanes_are_grouped_without_effect_on_results(spark, monkeypatch):
    rng = np.random.default_rng(5)
    counts = {"a": 9, "b": 4, "c": 1, "d": 7}
    rows = [(m, s, "train", p, rng.random(3).tolist(), float(rng.random())) for m in (1, 2) for s, n in counts.items() for p in range(n)]
    windows = spark.createDataFrame(rows, "model_id long, symbol string, split string, pos long, x array<double>, y double")
    start = {m: (h, 3, True, K.init_params(h, np.random.default_rng(m)), None) for m, h in ((1, 2), (2, 4))}
    for most in (64, 1, 3):
        monkeypatch.setattr(M, "LANES_PER_GROUP", most)
        got = M.train(windows, ["symbol"], ["model_id", "symbol"], start, 3, 0.1).collect()
        assert len(got) == 8
        for r in got:
            own = [(x, y) for m, s, _, _, x, y in rows if (m, s) == (r.model_id, r.symbol)]
            want, _, _ = K.sgd_epochs_single(start[r.model_id][3], r.hidden, np.array([x for x, _ in own]), np.array([y for _, y in own]), True, 3, 0.1)
            assert np.allclose(r.params, want, atol=1e-12)
