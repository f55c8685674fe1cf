"""A character tagger: a bidirectional LSTM whose outputs feed a linear-chain CRF, in numpy.

Characters come as small class numbers in windows of equal width, shape
(windows, width).  Training maximises the likelihood of the labelled tag
sequences; ``decode`` finds the most likely one for each window.  Both reading
directions run side by side, as the first axis of the LSTM's arrays.
"""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def new_params(classes: int, tags: int, hidden: int, rng: np.random.Generator) -> Params:
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)
    params = {"inputs": draw(2, classes, 4 * hidden), "state": draw(2, hidden, 4 * hidden),
              "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32),
              "transitions": np.zeros((tags, tags), np.float32)}
    params["inputs"][:, :, hidden:2 * hidden] += 1  # start out remembering
    return params


def both_ways(x: np.ndarray) -> np.ndarray:
    """Class numbers by step, direction and window."""
    return np.stack([x.T, x.T[::-1]], 1)


def lstm(x: np.ndarray, params: Params, keep: bool = False):
    """Hidden states by step, direction and window; with ``keep`` also what ``lstm_gradients`` needs."""
    inputs, state = params["inputs"], params["state"]
    steps, _, n = x.shape
    hidden = state.shape[1]
    h = c = np.zeros((2, n, hidden), np.float32)
    out, kept = np.empty((steps, 2, n, hidden), np.float32), []
    ways = np.arange(2)[:, None]
    for t in range(steps):
        z = inputs[ways, x[t]] + h @ state
        gates, new = 0.5 * np.tanh(0.5 * z[..., :3 * hidden]) + 0.5, np.tanh(z[..., 3 * hidden:])
        before, c = c, gates[..., hidden:2 * hidden] * c + gates[..., :hidden] * new
        tanh = np.tanh(c)
        if keep:
            kept.append((before, gates, new, tanh))
        h = out[t] = gates[..., 2 * hidden:] * tanh
    return out, kept


def lstm_gradients(x: np.ndarray, params: Params, out: np.ndarray, kept: list, grad: np.ndarray) -> Params:
    """Gradients of the input tables and state matrices, given those of the hidden states."""
    back = params["state"].transpose(0, 2, 1)
    hidden = back.shape[2]
    dz = np.empty((*out.shape[:3], 4 * hidden), np.float32)
    dh = dc = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        before, gates, new, tanh = kept[t]
        enter, leave = gates[..., :hidden], gates[..., 2 * hidden:]
        dh = dh + grad[t]
        dc = dc + dh * leave * (1 - tanh * tanh)
        dz[t, ..., :3 * hidden] = np.concatenate([dc * new, dc * before, dh * tanh], 2) * gates * (1 - gates)
        dz[t, ..., 3 * hidden:] = dc * enter * (1 - new * new)
        dh, dc = dz[t] @ back, dc * gates[..., hidden:2 * hidden]
    d_inputs = np.zeros_like(params["inputs"])
    np.add.at(d_inputs, (np.arange(2)[:, None], x), dz)
    return {"inputs": d_inputs, "state": np.einsum("tdnh,tdnk->dhk", out[:-1], dz[1:], optimize=True)}


def scores(params: Params, out: np.ndarray) -> np.ndarray:
    """Tag scores of shape (width, windows, tags)."""
    return np.concatenate([out[:, 0], out[::-1, 1]], 2) @ params["out"] + params["bias"]


def gradients(params: Params, x: np.ndarray, tags: np.ndarray) -> tuple[float, Params]:
    """Mean negative log-likelihood of the tag sequences, and its gradients."""
    ways = both_ways(x)
    out, kept = lstm(ways, params, keep=True)
    s = scores(params, out)
    steps, n, k = s.shape
    top = s.max(2, keepdims=True)
    weight, move, y = np.exp(s - top), np.exp(params["transitions"]), tags.T
    ahead, behind, scale = np.empty_like(s), np.ones_like(s), np.empty((steps, n, 1), np.float32)
    for t in range(steps):
        now = weight[t] * (ahead[t - 1] @ move if t else 1)
        scale[t] = now.sum(1, keepdims=True)
        ahead[t] = now / scale[t]
    for t in range(steps - 2, -1, -1):
        behind[t] = (behind[t + 1] * weight[t + 1] / scale[t + 1]) @ move.T
    ds = ahead * behind
    d_moves = np.einsum("tni,tnj->ij", ahead[:-1], (weight * behind / scale)[1:], optimize=True) * move
    np.add.at(d_moves, (y[:-1], y[1:]), -1)
    right = np.take_along_axis(s, y[:, :, None], 2).sum() + params["transitions"][y[:-1], y[1:]].sum()
    np.put_along_axis(ds, y[:, :, None], np.take_along_axis(ds, y[:, :, None], 2) - 1, 2)
    ds /= n
    hidden = out.shape[3]
    both = np.concatenate([out[:, 0], out[::-1, 1]], 2)
    d_both = ds @ params["out"].T
    grads = lstm_gradients(ways, params, out, kept, np.stack([d_both[..., :hidden], d_both[::-1, :, hidden:]], 1))
    grads |= {"out": np.einsum("tnh,tnk->hk", both, ds, optimize=True), "bias": ds.sum((0, 1)),
              "transitions": d_moves / n}
    return float((np.log(scale).sum() + top.sum() - right) / n), grads


def train(x: np.ndarray, tags: np.ndarray, classes: int, n_tags: int, hidden: int = 16, steps: int = 150,
          batch: int = 64, rate: float = 0.03, seed: int = 7) -> Params:
    """Fit a tagger to windows ``x`` and their tags by Adam; the same input gives the same tagger."""
    rng = np.random.default_rng(seed)
    params = new_params(classes, n_tags, hidden, rng)
    mean = {k: np.zeros_like(v) for k, v in params.items()}
    square = {k: np.zeros_like(v) for k, v in params.items()}
    for step in range(1, steps + 1 if len(x) else 1):
        rows = rng.integers(0, len(x), batch)
        _, grads = gradients(params, x[rows], tags[rows])
        now = rate * (1 - 0.9 * step / steps)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            params[k] = params[k] - now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return params


def decode(params: Params, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best tag sequence of each window, and how far each tag's score leads that of tag 0."""
    s = scores(params, lstm(both_ways(x), params)[0])
    steps, n, k = s.shape
    best, came = s[0], np.zeros((steps, n, k), np.int8)
    for t in range(1, steps):
        paths = best[:, :, None] + params["transitions"]
        came[t] = paths.argmax(1)
        best = paths.max(1) + s[t]
    tags = np.empty((steps, n), np.int64)
    tags[-1] = best.argmax(1)
    for t in range(steps - 1, 0, -1):
        tags[t - 1] = came[t][np.arange(n), tags[t]]
    lead = np.take_along_axis(s, tags[:, :, None], 2)[:, :, 0] - s[:, :, 0]
    return tags.T, lead.T
