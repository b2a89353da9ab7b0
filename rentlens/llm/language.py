"""Language identification in two steps: the family first, then the language in it.

Within a family, and between families, every pair of classes has a linear support
vector machine over byte n-grams; the class that wins most pairs, then the one with
the larger margins, is taken. Closely related languages are thus told apart by
weights that had to separate nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, text_slices

#: Languages by family. One that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "iranian": "fa ps ku tg",
    "indic": "hi ur bn mr gu pa ne si",
    "turkic": "tr az kk uz ky tk tt",
    "semitic": "ar he am mt",
    "uralic": "fi et hu",
    "celtic": "ga gd cy br",
    "malayic": "id ms jv su tl",
}
UNDETERMINED = "und"
_FAMILY_OF = {language: family for family, names in FAMILIES.items() for language in names.split()}
_LETTER = re.compile(r"[^\W\d_]")
_SIZE = 1 << 13
#: Bytes that are no ASCII letters and no part of a longer character count as space.
_PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples, in lower case."""
    b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_PLAIN) + b" ", np.uint8).astype(np.uint32)
    pairs = b[:-1] * 257 + b[1:]
    b = (pairs[:-1] * 263 + b[2:]) * np.uint32(2654435761) >> np.uint32(20)
    pairs = (pairs * np.uint32(2246822519) >> np.uint32(20)) + np.uint32(_SIZE // 2)
    counts = np.bincount(b, minlength=_SIZE) + np.bincount(pairs, minlength=_SIZE)
    return np.sqrt(counts / max(1, len(b) + len(pairs))).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; y is 1 or -1, or 0 for rows to pass over."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), np.where(y < 0, 0.5 / max(1, (y < 0).sum()), 0)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * (share @ np.einsum("ij,ij->i", x, x)) + penalty)
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * (2 * (share * short * y) @ x - penalty * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


class LanguageModel:
    """Pairwise machines between families and between the languages of each."""

    def __init__(self, examples: list[tuple[str, str]]) -> None:
        self.languages = sorted({language for _, language in examples})
        if not self.languages:
            raise ValueError("no labelled documents to learn from")
        # Classes that are told apart lie side by side, so that each machine learns from a view of one matrix.
        examples = sorted(examples, key=lambda e: (_FAMILY_OF.get(e[1], e[1]), e[1]))
        # An excerpt of each text, too: short texts have few n-grams.
        texts = [(part, a) for t, a in examples for part in (t, " ".join(t.split()[:12]))]
        x = np.ones((len(texts), _SIZE + 1), np.float32)
        for row, (text, _) in zip(x, texts, strict=True):
            row[:-1] = features(text)
        language = np.array([a for _, a in texts])
        family = np.array([_FAMILY_OF.get(a, a) for _, a in texts])
        self.members = {f: sorted(set(language[family == f])) for f in sorted(set(family))}
        self.pairs: list[tuple[str, str]] = []
        weights = []
        for of, groups in ((family, [list(self.members)]), (language, self.members.values())):
            for classes in groups:
                for a, b in combinations(classes, 2):
                    side = (of == a).astype(np.float32) - (of == b)
                    first, last = np.flatnonzero(side)[[0, -1]]
                    weights.append(_separate(x[first : last + 1], side[first : last + 1].astype(np.float32)))
                    self.pairs.append((a, b))
        self.weights = np.array(weights, np.float32).reshape(len(weights), _SIZE + 1).T

    def _choose(self, classes: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The winner and how sure its closest decision is, from 0 to 1."""
        if len(classes) == 1:
            return classes[0], 1.0
        own = {c: [] for c in classes}
        for a, b in combinations(classes, 2):
            own[a].append(margins[a, b])
            own[b].append(-margins[a, b])
        best = max(classes, key=lambda c: (sum(m > 0 for m in own[c]), sum(own[c])))
        return best, float(1 / (1 + np.exp(-4 * np.clip(min(own[best]), -20, 20))))

    def predict(self, text: str) -> tuple[str, float]:
        if not _LETTER.search(text):
            return UNDETERMINED, 0.0
        margins = dict(zip(self.pairs, features(text) @ self.weights[:-1] + self.weights[-1], strict=True))
        family, sure = self._choose(list(self.members), margins)
        language, surer = self._choose(self.members[family], margins)
        return language, sure * surer


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text.

    ``score`` is 0 to 1. A NULL text, or one without letters, is ``und`` with score
    0; so is every text where there is no model. Other columns are ignored, and an empty
    table gives an empty one.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            found = [model.predict(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found]), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    if model is None:
        return id_and_text(docs).select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return id_and_text(docs).mapInArrow(look, "doc_id long, lang_pred string, score double")
