"""Byte-level BPE vocabularies read from files of public tokenizer libraries.

A vocabulary travels to the tasks as the bytes of its file and is built there
once per task, so executors need no access to the file itself.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

#: How both vocabularies split text into separately encoded pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankVocabulary:
    """A file of base64 tokens and ranks, encoded with the tiktoken library."""

    #: Words encoded in one call.
    words_per_call = 20_000

    def __init__(self, data: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.data, self.pattern = data, pattern

    def __getstate__(self) -> dict:
        return {"data": self.data, "pattern": self.pattern}

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.data.splitlines()) if t}

    @cached_property
    def _encoding(self):
        import tiktoken

        return tiktoken.Encoding(
            "words", pat_str=self.pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The token-byte table: position i holds the bytes of id i (NULL for unused ids)."""
        table = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            table[rank] = token
        return pa.array(table, pa.large_binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return np.asarray(pa.compute.fill_null(pa.compute.binary_length(self.token_bytes), 0), dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._encoding.encode_to_numpy(text, disallowed_special=()), dtype=np.uint32)


class TokenizerVocabulary(RankVocabulary):
    """A JSON file of the tokenizers library; strings of special tokens count as ordinary text."""

    words_per_call = 1_000

    @cached_property
    def _tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.data.decode("utf-8"))
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        # Byte-level files write each byte as one printable character: itself
        # where it is printable Latin-1, else the next one from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocab = self._tokenizer.get_vocab(with_added_tokens=True)
        return {
            bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode(): i
            for token, i in vocab.items()
        }

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32
        )


class PieceVocabulary(RankVocabulary):
    """A model file of the sentencepiece library, with byte fallback."""

    @cached_property
    def _processor(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.data)

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Position i holds the bytes that id i stands for (NULL for control pieces)."""
        model = self._processor
        return pa.array(
            [
                None
                if model.is_control(i) or model.is_unknown(i)
                else bytes([int(model.id_to_piece(i)[3:-1], 16)])
                if model.is_byte(i)
                else model.id_to_piece(i).replace("\u2581", " ").encode()
                for i in range(model.get_piece_size())
            ],
            pa.large_binary(),
        )

    def encode(self, text: str) -> np.ndarray:
        return np.asarray(self._processor.encode(text), dtype=np.uint32)

    @cached_property
    def within_words(self) -> bool:
        """Whether no piece holds a space after another character: words then encode on their own."""
        return not any(b" " in (t or b"").lstrip(b" ") for t in self.token_bytes.to_pylist())

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts``, one after the other, and how many each has."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(texts), 1000):
            found = self._processor.encode(texts.slice(k, 1000).to_pylist(), num_threads=1)
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, counts[-1].sum()))
        return np.concatenate(ids), np.concatenate(counts)


def load(path: str) -> RankVocabulary:
    """The vocabulary in ``path``: ``.tiktoken`` ranks, a ``.json`` tokenizer or a ``.model`` of pieces."""
    with open(path, "rb") as f:
        data = f.read()
    if path.endswith(".model"):
        return PieceVocabulary(data)
    return (TokenizerVocabulary if path.endswith(".json") else RankVocabulary)(data)
