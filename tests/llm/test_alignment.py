"""Token alignment against a plain version that walks over every byte."""

import os
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.llm import alignment, vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides():
    return [vocabulary.load(os.path.join(FOLDER, f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    """The same results by the tokenizer libraries and loops."""
    import sentencepiece
    from tokenizers import Tokenizer

    one = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def piece_bytes(i):
        piece = other.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if other.is_byte(i) else piece.replace("▁", " ").encode()

    documents = []
    for doc_id, text in rows:
        a = b = []
        if text:
            a = [(i, bytes(byte_of[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, piece_bytes(i)) for i in other.encode(text)]
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
                a = b = []
        groups, left, right = [], list(a), list(b)
        while left:
            ga, gb = [left.pop(0)], [right.pop(0)]
            while (sizes := [sum(len(t) for _, t in g) for g in (ga, gb)])[0] != sizes[1]:
                (ga if sizes[0] < sizes[1] else gb).append((left if sizes[0] < sizes[1] else right).pop(0))
            groups.append(([i for i, _ in ga], [i for i, _ in gb]))
        documents.append((doc_id, len(a), len(b), groups))
    count = defaultdict(int)
    for *_, groups in documents:
        for pair in {(x, y) for ga, gb in groups for x in ga for y in gb}:
            count[pair] += 1
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    out = []
    for doc_id, n_a, n_b, groups in documents:
        links = [(x, y) for ga, gb in groups for x in ga for y in gb]
        text = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        n_best = sum(count[p] == best[p[0]] for p in links)
        out.append((doc_id, n_a, n_b, len(groups), len(links), n_best, sum(count[p] for p in links), text))
    return out


ODD = [
    None, "", " ", "  two  spaces ", "plain words here", "plain words here", "a▁b", "<|endoftext|> <s> <unk>",
    "tab\tand\nline\r\n  end\n", "你好，世界", "\U0001f600\U0001f469‍\U0001f680 ok", "café café", "x\0y", "1234567 12.5%",
    "unbroken" * 400, "aaaaaaaaaaaaaaaaaaaaaaaaaa", "﻿mark", " no break",
]


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_odd_texts_match_the_plain_version(spark, sides):
    rows = [(i if i % 4 else None, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, n_a string")
    assert found(alignment.align(docs, *sides, block_bytes=500)) == sorted(plain(rows), key=str)


def test_stored_documents_match_the_plain_version(spark, sides, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert found(alignment.align(docs.repartition(3), *sides, block_bytes=50_000)) == sorted(plain(rows), key=str)


def test_empty_table(spark, sides):
    docs = spark.createDataFrame([], "doc_id long, text string")
    result = alignment.align(docs, *sides)
    assert result.count() == 0 and "groups" in result.columns
    assert found(alignment.align(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), *sides)) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ]


def test_each_word_is_encoded_once(sides, monkeypatch):
    seen, encode_all = [], vocabulary.PieceVocabulary.encode_all

    def counted(self, texts):
        seen.extend(texts.to_pylist())
        return encode_all(self, texts)

    monkeypatch.setattr(vocabulary.PieceVocabulary, "encode_all", counted)
    tokens = alignment.WordTokens(*sides)
    for block in (["the cat and the dog", "the dog"], ["a dog and the cat"]):
        alignment.encode_both(pa.array(block), tokens)
    assert sorted(seen) == ["a", "and", "cat", "dog", "the"]


def test_cut_and_whole_texts_have_the_same_tokens(sides, monkeypatch):
    texts = pa.array([t or "" for t in ODD] + ["ends in a space ", " ", "à\u3000 la\u00a0 fin\n ", "x\n\n  y  z\t "])

    def encoded(known_bytes):
        tokens = alignment.WordTokens(*sides, known_bytes)
        out = []
        for text in texts:
            *both, codes, _ = alignment.encode_both(pa.array([text]), tokens)
            out.append([side.take(codes).ids.tolist() for side in both])
        return out

    cut = encoded(1 << 20)
    assert encoded(0) == cut
    # As for a model whose pieces reach across spaces.
    monkeypatch.setattr(vocabulary.PieceVocabulary, "within_words", False)
    monkeypatch.delitem(sides[1].__dict__, "within_words", raising=False)
    assert encoded(1 << 20) == cut


def test_only_the_encoding_step_holds_the_vocabularies(spark, sides, monkeypatch):
    sent, state, stored = [], vocabulary.RankVocabulary.__getstate__, alignment.stored

    def encoded(df, name):
        blocks = stored(df, name)
        assert sent
        sent.clear()
        return blocks

    monkeypatch.setattr(vocabulary.RankVocabulary, "__getstate__", lambda self: sent.append(self) or state(self))
    monkeypatch.setattr(alignment, "stored", encoded)
    found = alignment.align(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), *sides)
    assert [r["doc_id"] for r in found.collect()] == [1]
    assert not sent
