"""A linear-chain conditional random field with two labels, trained in numpy.

``gain`` is what an item's features add to label 1; ``step[i, j]`` is the weight of
label j right after label i.
"""

from __future__ import annotations

import numpy as np


def pad(rows: list[np.ndarray]) -> np.ndarray:
    """Arrays of different lengths in one, filled up with zeros."""
    out = np.zeros((len(rows), max(map(len, rows)), *rows[0].shape[1:]))
    for a, b in zip(out, rows, strict=True):
        a[: len(b)] = b
    return out


def marginals(gain: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 per item, and of each pair of neighbouring labels summed over all items.

    ``gain`` has a row per chain, filled up to the longest; ``lengths`` how many items
    each chain has.
    """
    n, most = gain.shape
    emit = np.stack([np.exp(-np.logaddexp(0, gain)), np.exp(-np.logaddexp(0, -gain))], axis=2)
    go = np.exp(step - step.max())
    ahead = np.empty((n, most, 2))
    behind = np.full((n, most, 2), 0.5)
    now = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, most):
        now = (now @ go) * emit[:, t]
        now = now / now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    pairs = np.zeros((2, 2))
    for t in range(most - 2, -1, -1):
        later = emit[:, t + 1] * behind[:, t + 1]
        inside = (t + 1 < lengths)[:, None]
        back = later @ go.T
        behind[:, t] = np.where(inside, back / back.sum(axis=1, keepdims=True), 0.5)
        both = ahead[:, t, :, None] * go * later[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True) * inside[:, :, None]).sum(axis=0)
    good = ahead * behind
    return good[:, :, 1] / good.sum(axis=2), pairs


def fit(
    rows: list[np.ndarray], labels: list[np.ndarray], weights: list[np.ndarray], steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and steps that make the labels of all chains most likely, by gradient ascent.

    ``weights`` says how much each item counts.
    """
    x, y, weight = pad(rows), pad(labels), pad(weights)
    lengths = np.array([len(r) for r in rows])
    wanted = np.zeros((2, 2))
    for own in labels:
        np.add.at(wanted, (own[:-1].astype(int), own[1:].astype(int)), 1)
    total = max(1.0, wanted.sum())
    values = [np.zeros(x.shape[2]), np.zeros((2, 2))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for k in range(1, steps + 1):
        chance, pairs = marginals(x @ values[0], lengths, values[1])
        slopes = [
            np.einsum("nt,ntf->f", weight * (y - chance), x) - 1e-5 * values[0],
            (wanted - pairs) / total - 1e-2 * values[1],
        ]
        for value, slope, mean, square in zip(values, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * mean / (1 - 0.9**k) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return values[0], values[1]


def most_likely(gain: np.ndarray, step: np.ndarray) -> np.ndarray:
    """The most likely labels of one chain (Viterbi)."""
    best = np.array([0.0, gain[0]])
    came = np.zeros((len(gain), 2), int)
    for t in range(1, len(gain)):
        reach = best[:, None] + step
        came[t] = reach.argmax(axis=0)
        best = reach.max(axis=0) + (0.0, gain[t])
    out = np.zeros(len(gain), int)
    out[-1] = best.argmax()
    for t in range(len(gain) - 1, 0, -1):
        out[t - 1] = came[t, out[t]]
    return out
