"""Toxicity scores from a small recurrent network over overlapping windows of words.

A word enters as the sum of embeddings of itself and of the character runs at its
edges, so that unseen forms of a known insult still count. Gated recurrent units read
each window in both directions, attention pools their states, and the highest window
decides for the document: one insult in a long text is not averaged away.

Only documents are labelled. Training first takes random windows with the label of
their document, then those that the network itself finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, text_slices
from rentlens.llm.passages import WINDOW, trimmed, windows

_WIDTH, _STATES = 12, 8
_RUNS = (None, (0, 3), (0, 5), (0, 7), (-4, None))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of every word and of the character runs at its edges."""
    words = trimmed(words)
    columns = []
    for k, run in enumerate(_RUNS):
        part = words if run is None else pc.utf8_slice_codeunits(words, *run)
        own = np.asarray(part.to_pandas(), dtype=object)
        hashed = pd.util.hash_array(own, categorize=False) if len(own) else np.zeros(0, np.uint64)
        columns.append(hashed + np.uint64(k))
    return np.stack(columns, axis=1)


class ToxicityModel:
    """The network and its training, in numpy."""

    def __init__(self, examples: list[tuple[str, int]], rounds: int = 16, spread: int = 8, seed: int = 7) -> None:
        """Only words and character runs that tell the labels apart enter the network.

        They occur in ``spread`` examples or more, and in one label's by more than four
        standard errors more often than in all: the rest would only be learnt by heart.
        A fifth of the examples is kept aside to set the scale of document scores.
        """
        if not examples:
            raise ValueError("no labelled documents to learn from")
        rng = np.random.default_rng(seed)
        rng.shuffle(examples := list(examples))
        aside, examples = examples[: len(examples) // 5], examples[len(examples) // 5 :]
        words, places, text, _ = windows(pa.array([t for t, _ in examples], pa.string()))
        inside = places.ravel() >= 0
        found = np.unique(np.stack([np.repeat(text, WINDOW), places.ravel()], axis=1)[inside], axis=0)
        hashes, codes = np.unique(word_hashes(words), return_inverse=True)
        codes = codes.reshape(len(words), len(_RUNS))
        pairs = np.unique(np.concatenate([found[:, 0] * len(hashes) + codes[found[:, 1], k] for k in range(len(_RUNS))]))
        label = np.array([float(y) for _, y in examples], np.float32)
        doc, code = np.divmod(pairs, max(1, len(hashes)))
        toxic, all_of = label.sum(), len(label)
        n = np.bincount(code, minlength=len(hashes))
        share = n / all_of
        apart = np.bincount(code, label[doc], len(hashes)) / max(1, toxic) - share
        error = np.sqrt(share * (1 - share) * (1 / max(1, toxic) - 1 / all_of) + 1e-9)
        self.known = hashes[(n >= spread) & (np.abs(apart) > 4 * error)]
        h, e = _STATES, _WIDTH
        shapes = {"embed": (len(self.known) + 1, e), "attend": (2 * h, h), "query": (h,), "out": (2 * h,), "bias": (1,)}
        for d in "fb":
            shapes |= {f"in_{d}": (e, 3 * h), f"state_{d}": (h, 3 * h), f"shift_{d}": (3 * h,)}
        self.p = {k: rng.normal(0, 0.05 if k == "embed" else 0.3, s).astype(np.float32) for k, s in shapes.items()}
        for k in ("bias", "shift_f", "shift_b"):
            self.p[k][:] = 0
        self.p["embed"][-1] = 0
        self._moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        self._steps = 0
        inputs = self.word_inputs(words)
        self.scale, self.shift = 1.0, 0.0
        for k in range(rounds):
            rank = rng.random(len(text))
            if k >= rounds // 4:
                rank = np.where(rng.random(len(text)) < 0.05, 99, self._windows(inputs, places))
            order = np.lexsort((-rank, text))
            first = np.searchsorted(text[order], text[order])
            nth = np.arange(len(order)) - first
            picked = rng.permutation(order[nth < np.where(label[text[order]] > 0, 2, 4)])
            share = label[text[picked]]
            weight = np.where(share > 0, 0.5 / max(share.mean(), 1e-3), 0.5 / max(1 - share.mean(), 1e-3))
            for a in range(0, len(picked), 128):
                some = picked[a : a + 128]
                self._learn(inputs, places[some], label[text[some]], weight[a : a + 128].astype(np.float32))
        del self._moments
        self._fit_scale(aside)

    def _fit_scale(self, aside: list[tuple[str, int]]) -> None:
        """Logistic scale from the worst window to the label of a document; most documents are clean."""
        label = np.array([float(y) for _, y in aside])
        if 0 < label.sum() < len(label):
            z = self._worst(pa.array([t for t, _ in aside], pa.string()))
            weight = np.where(label > 0, 0.15 / label.sum(), 0.85 / (1 - label).sum())
            for _ in range(2000):
                off = weight * (label - _sigmoid(self.scale * z + self.shift))
                self.scale += 0.1 * float(off @ z) - 1e-4 * self.scale
                self.shift += 0.1 * float(off.sum())

    def word_inputs(self, words: pa.Array) -> np.ndarray:
        """Embedding rows of every word and its runs; the last row, all zeros, stands for what is not known."""
        hashes = word_hashes(words)
        at = np.searchsorted(self.known, hashes)
        known = np.append(self.known, np.uint64(0))[at] == hashes
        return np.where(known & (at < len(self.known)), at, len(self.known))

    def _read(self, x: np.ndarray, inside: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States of one direction after each word; ``x`` holds the projected inputs."""
        h = np.zeros((len(x), _STATES), np.float32)
        out, kept = np.zeros((*x.shape[:2], _STATES), np.float32), []
        n = _STATES
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            from_state = h @ self.p[f"state_{d}"]
            gates = _sigmoid(x[:, t, : 2 * n] + from_state[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(x[:, t, 2 * n :] + reset * from_state[:, 2 * n :])
            before, m = h, inside[:, t, None]
            h = np.where(m, keep * h + (1 - keep) * new, h)
            out[:, t] = h
            kept.append((t, before, keep, reset, new, from_state[:, 2 * n :], m))
        return out, kept

    def _pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = np.tanh(states @ self.p["attend"])
        weight = np.exp(np.clip(seen @ self.p["query"], -30, 30)) * inside
        weight = weight / np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nts->ns", weight, states)
        return seen, weight, pooled, pooled @ self.p["out"] + self.p["bias"][0]

    def _windows(self, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How toxic every window is: above 0 rather so."""
        words = self.p["embed"][inputs].sum(axis=1) if len(inputs) else np.zeros((0, _WIDTH), np.float32)
        words = np.vstack([words, np.zeros((1, _WIDTH), np.float32)])
        ready = {d: words @ self.p[f"in_{d}"] + self.p[f"shift_{d}"] for d in "fb"}
        out = np.zeros(len(places), np.float32)
        for a in range(0, len(places), 2048):
            some = places[a : a + 2048]
            inside = some >= 0
            states = np.concatenate([self._read(ready[d][some], inside, d)[0] for d in "fb"], axis=2)
            out[a : a + 2048] = self._pool(states, inside)[3]
        return out

    def _learn(self, inputs: np.ndarray, places: np.ndarray, label: np.ndarray, weight: np.ndarray) -> None:
        """One step of gradient descent on a batch of windows."""
        p, n, inside = self.p, _STATES, places >= 0
        rows = inputs[places]
        x = p["embed"][rows].sum(axis=2) * inside[:, :, None]
        both = {d: self._read(x @ p[f"in_{d}"] + p[f"shift_{d}"], inside, d) for d in "fb"}
        states = np.concatenate([both[d][0] for d in "fb"], axis=2)
        seen, share, pooled, logit = self._pool(states, inside)
        g: dict[str, np.ndarray] = {}
        off = weight * (_sigmoid(logit) - label) / len(label)
        g["out"], g["bias"] = off @ pooled, np.array([off.sum()])
        to_pool = off[:, None] * p["out"]
        to_states = share[:, :, None] * to_pool[:, None, :]
        along = np.einsum("nts,ns->nt", states, to_pool)
        to_score = share * (along - (share * along).sum(axis=1, keepdims=True))
        g["query"] = np.einsum("nt,nts->s", to_score, seen)
        to_seen = to_score[:, :, None] * p["query"] * (1 - seen**2)
        g["attend"] = np.einsum("nts,ntk->sk", states, to_seen)
        to_states = to_states + to_seen @ p["attend"].T
        to_x = np.zeros_like(x)
        for i, d in enumerate("fb"):
            to_in = np.zeros((*places.shape, 3 * n), np.float32)
            g[f"state_{d}"] = np.zeros_like(p[f"state_{d}"])
            carry = np.zeros((len(places), n), np.float32)
            for t, before, keep, reset, new, recalled, m in reversed(both[d][1]):
                carry = carry + to_states[:, t, i * n : (i + 1) * n]
                own = carry * m
                to_new = own * (1 - keep) * (1 - new**2)
                to_keep = own * (before - new) * keep * (1 - keep)
                to_reset = to_new * recalled * reset * (1 - reset)
                back = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                to_in[:, t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
                g[f"state_{d}"] += before.T @ back
                carry = np.where(m, own * keep, carry) + back @ p[f"state_{d}"].T
            g[f"shift_{d}"] = to_in.sum(axis=(0, 1))
            g[f"in_{d}"] = np.einsum("nte,ntk->ek", x, to_in)
            to_x += to_in @ p[f"in_{d}"].T
        embed = np.zeros_like(p["embed"])
        for k in range(rows.shape[2]):
            np.add.at(embed, rows[:, :, k][inside], to_x[inside])
        embed[-1] = 0
        g["embed"] = embed
        self._steps += 1
        for k, slope in g.items():
            first, second = self._moments[k]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            size = np.sqrt(second / (1 - 0.99**self._steps)) + 1e-6
            p[k] -= (0.01 * first / (1 - 0.9**self._steps) / size).astype(np.float32)

    def _worst(self, texts: pa.Array) -> np.ndarray:
        words, places, text, _ = windows(texts)
        out = np.full(len(texts), -20.0)
        np.maximum.at(out, text, self._windows(self.word_inputs(words), places))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic, by its most toxic window."""
        return _sigmoid(self.scale * self._worst(texts) + self.shift)


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row: how toxic, 0 to 1, the worst window of its whole text is.

    NULL counts as empty; a text without words is one empty window. Other columns are
    ignored, an empty table gives an empty one, and without a model every score is 0.5.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")), pa.float64())],
                names=["doc_id", "score"],
            )

    if model is None:
        return id_and_text(docs).select("doc_id", F.lit(0.5).alias("score"))
    return id_and_text(docs).mapInArrow(look, "doc_id long, score double")
