"""Document quality from the labels a conditional random field gives to lines.

Every line is good or bad. Its own features, those of the lines next to it and the
labels of its neighbours decide together (a linear-chain conditional random field).
Forward and backward sums give the chance that a line is good; the mean over the
lines, weighted by their length, is the quality of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.chain import fit, marginals, pad
from rentlens.llm.common import id_and_text, text_slices

_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALS = re.compile(r"[A-Z\u00c0-\u00de]+")
_MARKS = re.compile(r"[^\w\s.,;:'\"()?-]")
_LONE_MARKS = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
_DIGITS = re.compile(r"[0-9]")
_EMPTY = [1.0] + [0.0] * 12


def _line(line: str, seen: bool) -> list[float]:
    """What a line looks like on its own; every value lies between 0 and 1."""
    words = line.split()
    if not words:
        return _EMPTY
    n, k = len(line), len(words)
    letters = sum(map(len, _LETTERS.findall(line)))
    marks = len(_MARKS.findall(line))
    return [
        0.0,
        letters / n,
        sum(map(len, _CAPITALS.findall(line))) / max(1, letters),
        min(1.0, marks / k),
        min(1.0, 8 * marks / n),
        len(_DIGITS.findall(line)) / n,
        len(set(words)) / k,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / k,
        len(_LONE_MARKS.findall(line)) / k,
        min(1.0, n / k / 20),
        min(1.0, np.log1p(n) / 8),
        float(line.rstrip()[-1] in ".!?:;"),
        float(seen),
    ]


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of a text with those of both neighbours, and the lines' lengths."""
    lines = text.split("\n")
    seen: set[str] = set()
    own = []
    for line in lines:
        own.append(_line(line, line in seen))
        seen.add(line)
    x = np.array(own)
    edge = np.zeros((1, x.shape[1]))
    before, after = np.vstack([edge, x[:-1]]), np.vstack([x[1:], edge])
    return np.hstack([x, before, after, np.ones((len(x), 1))]), np.array([len(a) for a in lines], float)


class QualityModel:
    """A linear-chain conditional random field over lines, and the scale of its document means.

    Only documents are labelled; in training each line carries the label of its
    document. Long texts are cut into chains of ``lines`` lines there, and all of them count.
    """

    def __init__(self, examples: list[tuple[str, int]], steps: int = 300, lines: int = 60) -> None:
        if not examples:
            raise ValueError("no labelled documents to learn from")
        made = [line_features(t) for t, _ in examples]
        label = np.array([float(y) for _, y in examples])
        share = np.where(label > 0, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
        chains = [(m[0][a : a + lines], y, w / len(m[0])) for m, y, w in zip(made, label, share, strict=True) for a in range(0, len(m[0]), lines)]
        self.w, self.step = fit(
            [r for r, _, _ in chains], [np.full(len(r), y) for r, y, _ in chains], [np.full(len(r), w) for r, _, w in chains], steps
        )
        self.scale, self.shift = 1.0, 0.0
        self._fit_scale(np.array(self.means(made)), label)

    def means(self, made: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
        """Length-weighted mean chance of a good line, per text."""
        out = [0.0] * len(made)
        order = sorted(range(len(made)), key=lambda i: len(made[i][0]))
        while order:
            # texts of like length together, about 100,000 lines at a time
            most = len(made[order[-1]][0])
            some = [i for i in order[-max(1, 100_000 // most) :] if 2 * len(made[i][0]) >= most]
            order = order[: len(order) - len(some)]
            gain = pad([made[i][0] @ self.w for i in some])
            good, _ = marginals(gain, np.array([len(made[i][0]) for i in some]), self.step)
            for i, g in zip(some, good, strict=True):
                weight = made[i][1] + 1e-9
                out[i] = float(g[: len(weight)] @ weight / weight.sum())
        return out

    def _fit_scale(self, mean: np.ndarray, label: np.ndarray) -> None:
        """Logistic scale that turns means into the chance of label 1."""
        z = self._spread(mean)
        for _ in range(500):
            p = 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30)))
            self.scale += 0.3 * float(((label - p) * z).mean()) - 1e-3 * self.scale
            self.shift += 0.3 * float((label - p).mean())

    @staticmethod
    def _spread(mean: np.ndarray) -> np.ndarray:
        mean = np.clip(mean, 1e-3, 1 - 1e-3)
        return np.log(mean / (1 - mean))

    def score(self, texts: list[str]) -> np.ndarray:
        z = self._spread(np.array(self.means([line_features(t) for t in texts])))
        return 1 / (1 + np.exp(-np.clip(self.scale * z + self.shift, -30, 30)))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row: the chance, 0 to 1, that its whole text is of good quality.

    NULL counts as empty; an empty text is one empty line. Other columns are ignored,
    an empty table gives an empty one, and without a model every score is 0.5.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text").to_pylist()), pa.float64())],
                names=["doc_id", "score"],
            )

    if model is None:
        return id_and_text(docs).select("doc_id", F.lit(0.5).alias("score"))
    return id_and_text(docs).mapInArrow(look, "doc_id long, score double")
