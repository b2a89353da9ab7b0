"""Overlapping windows of words, the unit that several operators judge."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words in a window, and from the start of one to the next.
WINDOW, STRIDE = 32, 16
_PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def trimmed(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation around them."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def windows(
    texts: pa.Array, marked: Callable[[pa.Array], np.ndarray] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and all windows, or those with a word that ``marked`` picks among the distinct ones.

    Per window: the places of its words among the distinct ones (-1 past the end), its
    text, and the number of its first word in that text. A text without words has one
    empty window.
    """
    lists = pc.utf8_split_whitespace(texts)
    flat = lists.flatten()
    keep = pc.not_equal(flat, "")
    upto = np.concatenate([[0], np.cumsum(np.asarray(keep))])
    counts = np.diff(upto[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
    coded = flat.filter(keep).dictionary_encode()
    codes = np.append(coded.indices.to_numpy(), -1)
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)) * STRIDE
    ends = np.cumsum(counts)
    start = (ends - counts)[text] + first
    if marked:
        upto = np.concatenate([[0], np.cumsum(np.append(marked(coded.dictionary), False)[codes[:-1]])])
        some = upto[np.minimum(start + WINDOW, ends[text])] > upto[start]
        start, text, first = start[some], text[some], first[some]
    at = start[:, None] + np.arange(WINDOW)
    return coded.dictionary, codes[np.where(at < ends[text][:, None], at, -1)], text, first
