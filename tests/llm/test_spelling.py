"""Spelling variants against a comparison of every two words."""

import random
from collections import Counter

from rentlens.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def random_words(seed, letters="abé", n=400, sizes=(1, 9)):
    r = random.Random(seed)
    return sorted({"".join(r.choices(letters, k=r.randint(*sizes))) for _ in range(n)})


def test_acceptor_accepts_its_words_and_shares_endings():
    words = ["baker", "bakes", "maker", "makes", "takes"]
    machine = spelling.Acceptor(words)

    def accepted(state, read=""):
        found = [read] if state in machine.final else []
        return found + [w for letter, to in machine.arcs[state].items() for w in accepted(to, read + letter)]

    assert sorted(accepted(machine.start)) == words
    # "b" and "m" lead to one state: their endings are the same.
    assert machine.arcs[machine.start]["b"] == machine.arcs[machine.start]["m"]
    assert len(machine.arcs) < sum(map(len, words)) // 2


def test_composition_lists_every_pair_once():
    words = random_words(1)
    pairs = list(spelling.one_edit_pairs(words))
    assert len(pairs) == len(set(pairs))
    assert {frozenset(p) for p in pairs} == {frozenset((a, b)) for a in words for b in words if a < b and near(a, b)}
    assert list(spelling.one_edit_pairs([])) == []


def test_parts_together_list_every_pair_once(spark):
    words = random_words(2, n=700) + ["x" * 3000, "x" * 3001]
    vocabulary = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, n long")
    found = [tuple(r) for r in spelling.near_words(vocabulary).collect()]
    count = {w: i + 1 for i, w in enumerate(words)}
    assert sorted(found) == sorted((a, b, count[b]) for a in words for b in words if near(a, b))


def test_variants_match_a_plain_version(spark):
    r = random.Random(3)
    vocabulary = [w for w in random_words(4, "abcé", 300, (4, 7))]
    texts = [" ".join(r.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=60)) for _ in range(120)]
    texts += [None, "", "Usual, usual; USUAL usuall usuall usuall", "É1é-abcde\nabcde\tabcde", "usual " * 5000]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, word string")

    import re

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        if others and -others[0][0] >= 2 * n:
            forms[w] = others[0][1]
        rows[w] = [forms.get(w), None, n, len(others), counts.get(forms.get(w))]
    for w, row in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        row[1] = root
    found = {r["word"]: list(r)[1:] for r in spelling.variants(docs).collect()}
    assert found == rows
    assert any(w in forms.values() for w in forms), "a chain of forms"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "1 2 3")], "doc_id long, text string")
    assert spelling.variants(docs).count() == 0
    assert spelling.variants(docs.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]
