import os
import pickle

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import bpe, records, vocabulary

# Made up for the test: white space of every kind, a cutting mark, several scripts.
TEXTS = [
    "", None, "Hello world, it's  a test\n\n foo \n bar", " lead", "trail ", "x\0y z", "  ", "\n", "héllo ñ 你好 世界",
    "tab\t here", "a　b c", "plain text here, with 12 numbers.", "same same", "same same", "word " * 5000,
]


#: Counts what is allocated through it; it must outlive all that is.
COUNTED = pa.proxy_memory_pool(pa.default_memory_pool())


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"])
def words(request):
    return vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def test_round_trip_equals_the_library(spark, words):
    rows = [(i if i % 5 else None, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = bpe.decode(bpe.encode(docs, words), words).collect()
    got = sorted((r["doc_id"] or -1, r["ids"], bytes(r["decoded"])) for r in found)
    want = sorted((i or -1, words.encode(t or "").tolist(), (t or "").encode()) for i, t, _ in rows)
    assert got == want
    packed = bpe.encode(docs, words, packed=True).collect()
    assert sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in packed) == sorted(w[1] for w in want)
    assert bpe.encode(docs.limit(0), words).collect() == []


def test_texts_are_cut_without_copying_them():
    texts = pa.array([" ".join(["incomprehensibilities"] * 5000)] * 50)
    usual = pa.default_memory_pool()
    pa.set_memory_pool(COUNTED)
    try:
        words, codes, counts = bpe.cut_words(texts, vocabulary.SPLIT_PATTERN)
    finally:
        pa.set_memory_pool(usual)
    assert COUNTED.max_memory() < texts.nbytes
    assert "".join(words.take(pa.array(codes)).to_pylist()) == "".join(texts.to_pylist())
    assert counts.sum() == len(codes)


def test_tasks_of_a_worker_share_one_vocabulary(words):
    message = bpe._messages([(0, 1, 2, bpe._pack_words(pa.array([" some", " words"])))])
    tasks = [pickle.loads(pickle.dumps(words)) for _ in range(2)]
    answers = [next(bpe._word_encoder(own)(iter([message]))) for own in tasks]
    assert answers[0] == answers[1]
    assert all(vars(own).keys() == {"data", "pattern"} for own in tasks)


def test_checks_are_crc32c():
    def crc(data):
        c = 0xFFFFFFFF
        for byte in data:
            c ^= byte
            for _ in range(8):
                c = (c >> 1) ^ (0x82F63B78 if c & 1 else 0)
        return c ^ 0xFFFFFFFF

    assert crc(b"123456789") == 0xE3069283  # the published check value
    rng = np.random.default_rng(0)
    data = [rng.integers(0, 2**32, n, dtype=np.uint32) for n in (1, 2, 3, 7, 100, 5, 0)]
    masked = [((c >> 15 | c << 17 & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF for c in (crc(d.tobytes()) for d in data)]
    assert records.masked_crc32c(data).tolist() == masked


def test_records_come_back_in_order(spark, words, scratch):
    rows = [(i * 7 % 15 if i else None, t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = records.write_records(docs, words, f"{scratch}/out", end_id=0, docs_per_file=4)
    assert index.select("file").distinct().count() > 1
    found = sorted(records.read_records(spark, f"{scratch}/out").collect(), key=lambda r: r["start"])
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r["doc_id"] for r in found] == [i for i, _ in want]
    start = 0
    for r, (_, text) in zip(found, want, strict=True):
        ids = [*words.encode(text or "").tolist(), 0]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_damage_is_noticed():
    content, _ = records.frame([1, None], [np.arange(5), np.arange(0)], wide=False)
    assert [(d, i.tolist()) for d, i in records.unframe(content, False)] == [(1, [0, 1, 2, 3, 4]), (None, [])]
    with pytest.raises(ValueError):
        list(records.unframe(content[:20] + b"\xff" + content[21:], False))
