"""NumPy arithmetic of a one-layer LSTM forecaster with scalar input.

These functions run inside Spark tasks (Arrow batches of windows) and never
touch Spark themselves. Parameters are one flat float64 vector in the order

    Wf, Wi, Wg, Wo   each H x (H+1), row-major, the last column multiplies x
    bf, bi, bg, bo   H each
    Wy               H
    by               1

which is 4H(H+2) + H + 1 values. With z = [h; x] and h = c = 0 at the start
of every window (the first value is skipped when `skip_first`):

    f = s(Wf z + bf)   i = s(Wi z + bi)   g = tanh(Wg z + bg)   o = s(Wo z + bo)
    c = f * c + i * g  h = o * tanh(c)    prediction = Wy h + by

The four gate matrices are used stacked as one (4H, H+1) matrix, so each step
is one matrix product. The logistic function is written 0.5 + 0.5 tanh(a/2),
which is exact and cannot overflow.
"""

from __future__ import annotations

import numpy as np


def param_count(hidden: int) -> int:
    """Number of parameters of a model with `hidden` units."""
    return 4 * hidden * (hidden + 2) + hidden + 1


def _layout(hidden: int):
    nw = 4 * hidden * (hidden + 1)
    return nw, nw + 4 * hidden, nw + 5 * hidden


def _gate_constants(hidden: int):
    """Scale, multiplier, offset and derivative factor that fuse the four gates."""
    sig = np.ones(4 * hidden, dtype=bool)
    sig[2 * hidden : 3 * hidden] = False
    scale = np.where(sig, 0.5, 1.0)
    mult = np.where(sig, 0.5, 1.0)
    offset = np.where(sig, 0.5, 0.0)
    deriv = np.where(sig, 0.25, 1.0)
    return scale, mult, offset, deriv


def unpack(params: np.ndarray, hidden: int):
    """Views (W, b, Wy, by) of a flat parameter vector; W is (4H, H+1)."""
    nw, nb, ny = _layout(hidden)
    return (
        params[:nw].reshape(4 * hidden, hidden + 1),
        params[nw:nb],
        params[nb:ny],
        params[ny:ny + 1],
    )


def init_params(hidden: int, rng: np.random.Generator) -> np.ndarray:
    """Initial weights: gate matrices U[0, 1) / sqrt(H + 1), the rest U[0, 1)."""
    nw, _, _ = _layout(hidden)
    p = rng.random(param_count(hidden))
    p[:nw] /= np.sqrt(hidden + 1)
    return p


def predict(params: np.ndarray, hidden: int, x: np.ndarray, skip_first: bool) -> np.ndarray:
    """Predictions for windows `x` (N, L) under one model; shape (N,).

    Windows pass in blocks whose state stays in the processor's cache.
    """
    W, b, wy, by = unpack(np.asarray(params, dtype=np.float64), hidden)
    x = np.asarray(x, dtype=np.float64)[:, 1 if skip_first else 0:]
    scale, mult, offset, _ = (v[:, None] for v in _gate_constants(hidden))
    H, Wz = hidden, np.hstack((W, b[:, None])) * scale
    out = np.empty(len(x))
    for at in range(0, len(x), 512):
        xs = x[at : at + 512].T
        z = np.zeros((H + 2, xs.shape[1]))
        z[H + 1] = 1.0
        c = np.zeros((H, xs.shape[1]))
        for step in xs:
            z[H] = step
            a = Wz @ z
            np.tanh(a, out=a)
            a *= mult
            a += offset
            c *= a[:H]
            c += a[H:2 * H] * a[2 * H:3 * H]
            np.multiply(a[3 * H:], np.tanh(c), out=z[:H])
        out[at : at + 512] = wy @ z[:H] + by[0]
    return out


def loss_and_gradient(
    params: np.ndarray, hidden: int, x: np.ndarray, y: np.ndarray, skip_first: bool
) -> tuple[float, np.ndarray]:
    """Loss sum((y - prediction)^2) / 2 over windows and its exact gradient.

    Backpropagation through time over every step of every window, with the
    windows of the batch processed together. Arrays are (units, windows), so
    each gate is one contiguous block, and [h; x; 1] is stacked for each step,
    so one product gives the gates and one the gradient of W and b.
    """
    params = np.asarray(params, dtype=np.float64)
    W, b, wy, by = unpack(params, hidden)
    x = np.asarray(x, dtype=np.float64)[:, 1 if skip_first else 0:]
    y = np.asarray(y, dtype=np.float64)
    n, steps = x.shape
    H = hidden
    scale, mult, offset, _ = (v[:, None] for v in _gate_constants(hidden))
    Wz = np.hstack((W, b[:, None])) * scale
    z = np.zeros((steps + 1, H + 2, n))
    z[:steps, H], z[:, H + 1] = x.T, 1.0
    act = np.empty((steps, 4 * H, n))
    c, tc = np.zeros((steps + 1, H, n)), np.empty((steps, H, n))
    for t in range(steps):
        a = np.matmul(Wz, z[t], out=act[t])
        np.tanh(a, out=a)
        a *= mult
        a += offset
        f, i, g, o = a.reshape(4, H, n)
        np.multiply(f, c[t], out=c[t + 1])
        c[t + 1] += i * g
        np.tanh(c[t + 1], out=tc[t])
        np.multiply(o, tc[t], out=z[t + 1, :H])
    h = z[steps, :H]
    err = wy @ h + by[0] - y
    grad = np.zeros_like(params)
    gW, gb, gwy, gby = unpack(grad, hidden)
    gwy[:] = h @ err
    gby[:] = err.sum()
    dh, dc = np.outer(wy, err), np.zeros((H, n))
    back, gz, dpre = np.ascontiguousarray(W[:, :H].T), np.zeros((4 * H, H + 2)), np.empty((4, H, n))
    for t in range(steps - 1, -1, -1):
        f, i, g, o = act[t].reshape(4, H, n)
        dc += dh * o * (1.0 - tc[t] * tc[t])
        np.multiply(dc * c[t], f * (1.0 - f), out=dpre[0])
        np.multiply(dc * g, i * (1.0 - i), out=dpre[1])
        np.multiply(dc * i, 1.0 - g * g, out=dpre[2])
        np.multiply(dh * tc[t], o * (1.0 - o), out=dpre[3])
        gz += dpre.reshape(4 * H, n) @ z[t].T
        dh = back @ dpre.reshape(4 * H, n)
        dc *= f
    gW[:], gb[:] = gz[:, :H + 1], gz[:, H + 1]
    return float(0.5 * np.dot(err, err)), grad


def descend(
    params: np.ndarray, hidden: int, x: np.ndarray, y: np.ndarray, skip_first: bool, rate: float, group: int
) -> tuple[np.ndarray, float]:
    """One pass over windows in order, with one step down the mean gradient of every `group` of them.

    Returns the new parameters and the loss, each window's taken before its step.
    """
    params, total = np.array(params, dtype=np.float64), 0.0
    for at in range(0, len(y), group):
        ys = y[at : at + group]
        loss, grad = loss_and_gradient(params, hidden, x[at : at + group], ys, skip_first)
        params -= rate / len(ys) * grad
        total += loss
    return params, total


@np.errstate(over="ignore")  # a gate far below zero is closed: 1 / (1 + inf) = 0
def sgd_epochs(
    params: np.ndarray,
    hidden: int,
    x: np.ndarray,
    y: np.ndarray,
    counts: np.ndarray,
    skip_first: bool,
    epochs: int,
    rate: float,
    x_valid: np.ndarray | None = None,
    y_valid: np.ndarray | None = None,
    valid_counts: np.ndarray | None = None,
):
    """Per-window gradient descent for B independent lanes at once.

    `params` is (B, P): one model per lane. `x` is (B, M, L) and `y` (B, M):
    lane b has `counts[b]` windows in time order, padded beyond. Each epoch
    visits a lane's windows in order and, for each, moves every parameter by
    `-rate` times the exact gradient of that window's (y - prediction)^2 / 2.
    Lanes never interact; batching them only shares the NumPy calls.

    Returns (params, train_loss, valid_loss): the loss arrays are (epochs, B);
    train loss sums each window's loss just before its update, valid loss is
    the loss over the lane's valid windows after the epoch (NaN without any).
    """
    counts = np.asarray(counts)
    # Lanes with the most windows first, so those still at work are always the first `n`.
    order = np.argsort(-counts, kind="stable")
    counts = counts[order]
    P = np.array(params, dtype=np.float64)[order]
    B, H = P.shape[0], hidden
    nw, nb, ny = _layout(hidden)
    scale, mult, offset, deriv = _gate_constants(hidden)
    # With s = 1 / (1 + exp(-2u)), tanh(u) = 2s - 1 and its derivative is 4s(1 - s).
    # An exponential and a quotient take a fraction of the time of np.tanh.
    scale, mult, offset, deriv = -2.0 * scale, 2.0 * mult, offset - mult, 4.0 * deriv
    M = int(counts.max(initial=0))
    first = 1 if skip_first else 0
    # (M, steps, B) and (M, B): one window of every lane lies together.
    x = np.ascontiguousarray(np.asarray(x, dtype=np.float64)[order, :M, first:].transpose(1, 2, 0)) if M else np.zeros((0, 0, B))
    y = np.ascontiguousarray(np.asarray(y, dtype=np.float64)[order, :M].T) if M else np.zeros((0, B))
    steps = x.shape[1]
    W = P[:, :nw].reshape(B, 4 * H, H + 1)
    Wh, wx = W[:, :, :H].copy(), W[:, :, H].copy()
    bias, wy, by = P[:, nw:nb].copy(), P[:, nb:ny].copy(), P[:, ny].copy()
    train_loss = np.zeros((epochs, B))
    valid_loss = np.full((epochs, B), np.nan)
    live = (counts[None, :] > np.arange(M)[:, None]).sum(axis=1).tolist()
    n = 0
    for e in range(epochs):
        for m in range(M):
            if live[m] != n:
                n = live[m]
                Whn, wxn, bn, wyn, byn = Wh[:n], wx[:n], bias[:n], wy[:n], by[:n]
                hs, cs = np.zeros((steps + 1, n, H)), np.zeros((steps + 1, n, H))
                th, act, dps = (np.empty((steps, n, 4 * H)) for _ in range(3))
                tc, gates, grad = np.empty((steps, n, H)), dps.reshape(steps, n, 4, H), np.empty((n, 4 * H, H))
            xm = x[m, :, :n, None]
            pre = xm * wxn
            pre += bn
            for t in range(steps):
                a = np.matmul(Whn, hs[t][:, :, None])[:, :, 0]
                a += pre[t]
                a *= scale
                np.exp(a, out=a)
                a += 1.0
                np.reciprocal(a, out=th[t])
                g = np.multiply(th[t], mult, out=act[t])
                g += offset
                c = np.multiply(g[:, :H], cs[t], out=cs[t + 1])
                c += g[:, H:2 * H] * g[:, 2 * H:3 * H]
                q = np.exp(-2.0 * c)
                q += 1.0
                np.divide(2.0, q, out=q)
                np.multiply(g[:, 3 * H:], np.subtract(q, 1.0, out=tc[t]), out=hs[t + 1])
            err = (wyn * hs[steps]).sum(axis=1) + byn - y[m, :n]
            train_loss[e, :n] += 0.5 * err * err
            # The gradient is linear in the error, so the rate goes in here once.
            err *= rate
            through = act[:, :, 3 * H:] * (1.0 - tc * tc)
            local = np.concatenate((cs[:-1], act[:, :, 2 * H:3 * H], act[:, :, H:2 * H], tc), axis=2)
            slope = 1.0 - th
            slope *= th
            slope *= deriv
            local *= slope
            local = local.reshape(steps, n, 4, H)
            dh, dc = err[:, None] * wyn, np.zeros((n, H))
            for t in range(steps - 1, -1, -1):
                dc += dh * through[t]
                np.multiply(local[t, :, :3], dc[:, None], out=gates[t, :, :3])
                np.multiply(local[t, :, 3], dh, out=gates[t, :, 3])
                dh = np.matmul(dps[t][:, None, :], Whn)[:, 0]
                dc *= act[t, :, :H]
            Whn -= np.matmul(dps.transpose(1, 2, 0), hs[:-1].transpose(1, 0, 2), out=grad)
            wxn -= (dps * xm).sum(axis=0)
            bn -= dps.sum(axis=0)
            wyn -= err[:, None] * hs[steps]
            byn -= err
        if x_valid is not None or e == epochs - 1:
            W[:, :, :H], W[:, :, H] = Wh, wx
            P[:, nw:nb], P[:, nb:ny], P[:, ny] = bias, wy, by
        if x_valid is not None:
            for b, lane in enumerate(order):
                nv = int(valid_counts[lane])
                if nv > 0:
                    d = y_valid[lane, :nv] - predict(P[b], H, x_valid[lane, :nv], skip_first)
                    valid_loss[e, b] = 0.5 * float(np.dot(d, d))
    back = np.argsort(order)
    return P[back], train_loss[:, back], valid_loss[:, back]


def sgd_epochs_single(
    params: np.ndarray,
    hidden: int,
    x: np.ndarray,
    y: np.ndarray,
    skip_first: bool,
    epochs: int,
    rate: float,
    x_valid: np.ndarray | None = None,
    y_valid: np.ndarray | None = None,
):
    """`sgd_epochs` for one lane, with one-dimensional arrays (fewer NumPy calls).

    Only the recurrence itself runs step by step; every product the backward
    pass needs is formed for all steps at once after the forward loop.
    Returns (params, train_loss, valid_loss) with loss arrays of shape (epochs,).
    """
    P = np.array(params, dtype=np.float64, copy=True)
    H = hidden
    W, bias, wy, by = unpack(P, H)
    scale, mult, offset, deriv = _gate_constants(H)
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    first = 1 if skip_first else 0
    grad = np.zeros_like(P)
    gW, gb, gwy, gby = unpack(grad, H)
    gWh = gW[:, :H]
    gwx = gW[:, H]
    train_loss = np.zeros(epochs)
    valid_loss = np.full(epochs, np.nan)
    n = x.shape[0] if x.ndim == 2 else 0
    T = x.shape[1] - first if n else 0
    hs = np.zeros((T + 1, H))
    cs = np.zeros((T + 1, H))
    th_all = np.zeros((T, 4 * H))
    dpres = np.zeros((T, 4 * H))
    Wh = W[:, :H]
    for e in range(epochs):
        for m in range(n):
            xs = x[m, first:]
            pre = np.outer(xs, W[:, H]) + bias
            h = hs[0]
            c = cs[0]
            for t in range(T):
                th = np.tanh((Wh @ h + pre[t]) * scale)
                th_all[t] = th
                f, i, g, o = (th * mult + offset).reshape(4, H)
                c = f * c + i * g
                h = o * np.tanh(c)
                cs[t + 1] = c
                hs[t + 1] = h
            act = th_all * mult + offset
            dact = (1.0 - th_all * th_all) * deriv
            tc = np.tanh(cs[1:])
            F = act[:, :H]
            O = act[:, 3 * H:]
            otc = O * (1.0 - tc * tc)
            zd = np.concatenate((cs[:-1], act[:, 2 * H:3 * H], act[:, H:2 * H], tc), axis=1) * dact
            err = float(wy @ h + by[0]) - y[m]
            train_loss[e] += 0.5 * err * err
            dh = err * wy
            dc = np.zeros(H)
            for t in range(T - 1, -1, -1):
                dcc = dc + dh * otc[t]
                dpre = zd[t] * np.concatenate((dcc, dcc, dcc, dh))
                dpres[t] = dpre
                dh = dpre @ Wh
                dc = dcc * F[t]
            gWh[:] = dpres.T @ hs[:T]
            gwx[:] = dpres.T @ xs
            gb[:] = dpres.sum(axis=0)
            gwy[:] = err * h
            gby[0] = err
            P -= rate * grad
        if x_valid is not None and len(x_valid) > 0:
            d = np.asarray(y_valid, dtype=np.float64) - predict(P, H, x_valid, skip_first)
            valid_loss[e] = 0.5 * float(np.dot(d, d))
    return P, train_loss, valid_loss
