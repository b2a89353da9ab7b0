import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from rentlens.llm import decontaminate, neighbours, personal_data, simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_trie_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    near = [base]
    for k in (1, 2, 3, 4, 5, 6):
        near.append(base ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 200)).astype(np.uint64), axis=0))
    values = np.unique(np.concatenate(near))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    want = simhash.merge(np.arange(len(values)), a, b)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    for node_size in (100, 65_536):
        links = simhash.links(prints, 4, node_size).toPandas()
        ends = [np.searchsorted(values, links[c].to_numpy().view(np.uint64)) for c in "ab"]
        assert (simhash.merge(np.arange(len(values)), *ends) == want).all()


def test_near_duplicate_groups(spark):
    long_text = " ".join(f"word{i}" for i in range(3000))
    texts = ["", None, " \n", "One two", "one  TWO", long_text, long_text + " end", "quite another text here", "Été ici"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == {i: fingerprint(t or "") for i, t in enumerate(texts)}
    assert [found[i]["component_id"] for i in range(9)] == [0, 0, 0, 3, 3, 5, 5, 7, 8]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_neighbours_recall(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 32)).astype(np.float32)
    x[10:40] = x[5]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9100, []), (9200, [0.0] * 32), (9300, [float("nan")] * 32), (9400, [None] + [1.0] * 31), (None, [1.0] * 32)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(vectors, F.col("vec_id") % 100 == 0, block_rows=3000).toPandas()
    assert set(found.query_id) == set(range(0, 6000, 100)) and len(found) == 600
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        own = own.sort_values("rank")
        np.testing.assert_allclose(own.score, far[own.vec_id], atol=1e-12)
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(6000), far))[:10]))
    assert hits >= 0.9 * 600


def test_personal_data_formats_and_redaction(spark):
    # All of it is made up for the test.
    texts = [
        "a@b.c.d@e.f x_y@z.w.. a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.3.4", "4111-1111-1111-1111  4111",
        "ü é +1 (555) 123-4567 or 4111111111111111", "1" * 50_000, "1 2 3 " * 20_000, "a" * 50_000, "x@" + "b.c" * 20_000, "", None,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in personal_data.spans(docs).collect()}
    assert found[0] == [("email", 0, 7), ("email", 12, 19), ("email", 22, 27), ("email", 27, 33)]
    assert found[1] == [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 37)]
    assert found[2] == [("card", 0, 19)]
    assert found[3] == [("phone", 4, 21), ("card", 25, 41)]
    assert [len(found[i]) for i in range(4, 10)] == [0, 0, 0, 1, 0, 0]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert redacted[3] == "ü é <PHONE> or <CARD>" and redacted[8] == "" and redacted[9] is None


def test_contexts_find_unseen_identifiers(spark):
    # Made-up card numbers and a customer code in the same company; years elsewhere.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    texts = [f"please bill card number: {c} today" for c in cards] + ["please bill card number: KX-88412-77 today", "in the year: 2024-2025 it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in personal_data.spans(docs).collect()}
    assert kinds[6] == ["other"] and kinds[7] == [] and all(kinds[i] == ["card"] for i in range(6))


def test_paraphrased_benchmark_items(spark):
    rng = np.random.default_rng(4)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(4000)]

    def text(n):
        return " ".join(rng.choice(words, n))

    items = [text(30) for _ in range(20)]
    docs = [text(200) for _ in range(60)]
    for i, item in enumerate(items):
        changed = [w if k % 6 else "other" for k, w in enumerate(item.split())]
        docs[i] += " " + " ".join(changed) + " " + text(50)
    table = spark.createDataFrame([*enumerate(docs), (None, None), (99, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (None, ""), (50, None)], "item_id long, text string")
    found = decontaminate.contaminated(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert decontaminate.contaminated(table, benchmark.limit(0)).count() == 0
    assert decontaminate.contaminated(table.limit(0), benchmark).count() == 0


def test_widespread_benchmark_items(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(4000)]
    items = [" ".join(rng.choice(words, 30)) for _ in range(20)]
    docs = [" ".join(rng.choice(words, 150)) + (f" {items[0]} " if i % 2 else " ") + " ".join(rng.choice(words, 50)) for i in range(400)]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 0) for i in range(1, 400, 2)}


def test_more_benchmark_items_than_dimensions(spark):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(20_000)]
    items = [" ".join(rng.choice(words, 30)) for _ in range(1500)]
    docs = [" ".join([*rng.choice(words, 20 + i % 16), item, *rng.choice(words, 40)]) for i, item in enumerate(items)]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(table, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(1500)}


def test_contexts_are_trusted_by_other_contexts_only(spark):
    # Made-up strings. Half of what follows "mixed" is known. "second" has only strings that "first" reveals, and one more.
    rows = [("card", f"m{i}", "mixed") for i in range(6)] + [("other", f"n{i}", "mixed") for i in range(6)]
    rows += [("card", f"c{i}", "first") for i in range(30)] + [("other", f"d{i}", "first") for i in range(6)]
    rows += [("other", f"d{i}", "second") for i in range(6)] + [("other", "new", "second")]
    found = personal_data.trusted_contexts(spark.createDataFrame(rows, "kind string, value string, context string"))
    assert {r["context"] for r in found.collect()} == {"first", "second"}


def test_paraphrase_without_the_rare_words(spark):
    """Rare words are replaced by others that go with them in the corpus: only the latent space sees that."""
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(5000)]
    usual, rare, instead = words[:21], words[21:32], words[32:43]
    others = [" ".join(rng.choice(words[100:], 30)) for _ in range(150)]
    # The item's usual words are everywhere; what replaces its rare words is known from another item.
    order = rng.permutation(32)
    item, paraphrase = (" ".join(np.array([*usual, *some])[order]) for some in (rare, instead))
    items = [item, *others, " ".join([*instead, *words[50:70]])]
    docs = [" ".join([*rng.choice(words[100:], 60), *rng.choice(usual, 4)]) for _ in range(1500)]
    docs += [" ".join([*rng.permutation([*rare, *instead]), *rng.choice(words[100:], 10)]) for _ in range(28)]
    docs.append(paraphrase)
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    known = decontaminate.learn(table, benchmark)
    place = {w: i for i, w in enumerate(known.terms.to_pylist())}
    a, b = (np.zeros(len(place)) for _ in range(2))
    for vector, text in ((a, item), (b, paraphrase)):
        at = [place[w] for w in text.split()]
        vector[at] = known.weight[at]
    assert a @ b / np.linalg.norm(a) / np.linalg.norm(b) < 0.2
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find(table, known, least_answer=0.3).collect()}
    assert (len(docs) - 1, 0) in found
    assert not any(i == 0 for d, i in found if d < len(docs) - 1)
