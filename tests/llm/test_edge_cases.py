"""Empty and unlabelled tables, clashing columns, odd pages, and data that only context gives away."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from rentlens.llm import html, neighbours, personal_data, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
JOBS = [queries.document_quality, queries.document_toxicity, queries.document_languages]


def save(spark, folder, documents):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "some item of a benchmark")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_unlabelled_documents_get_defined_results(spark, scratch):
    root = save(spark, scratch, [(1, "some words", None, "s", 10), (2, None, None, None, None)])
    quality, toxic, language = (job(spark, root).orderBy("doc_id").collect() for job in JOBS)
    assert [(r["score"], r["predicted"]) for r in quality] == [(0.5, 1)] * 2
    assert [r["score"] for r in toxic] == [0.5] * 2
    assert [(r["lang_pred"], r["score"]) for r in language] == [("und", 0.0)] * 2
    assert [r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()] == [1]


def test_empty_tables(spark, scratch):
    root = save(spark, scratch, [])
    for job in (*JOBS, queries.personal_data_spans, queries.near_duplicate_groups, queries.bpe_round_trip, queries.shard_places):
        assert job(spark, root).count() == 0
    assert corpus_pipeline.run(spark, root).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html.main_texts(pages, html.ArticleModel(html.sample_pages(20))).count() == 0
    assert neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_secrets_are_known_by_the_name_they_are_assigned_to(spark):
    # Made-up tokens, and a hash and an article number that are nobody's secret.
    rng = np.random.default_rng(4)

    def token():
        return "".join(rng.choice(list("0123456789abcdef"), 40))

    texts = [f'word{"abcdefgh"[i]} token = "{token()}" and so on' for i in range(8)]
    texts += [f"see commit {token()} for this", "the article number is 12345678 today"]
    docs = spark.createDataFrame([(i, t, "v", "f") for i, t in enumerate(texts)], "doc_id long, text string, version string, found string")
    found = {r["doc_id"]: [s["kind"] for s in r["found"]] for r in personal_data.spans(docs).collect()}
    assert found == {i: ["other"] * (i < 8) for i in range(10)}
    # Columns of any name stay as they are.
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns
    row = redacted.filter("doc_id = 0").first()
    assert row["text"] == 'worda token = "<OTHER>" and so on' and (row["version"], row["found"]) == ("v", "f")


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(100, 32)) * 10
    clustered = centers[rng.integers(0, 100, 4000)] + rng.normal(size=(4000, 32)) * 0.1
    even = rng.normal(size=(2000, 32))
    assert neighbours.measured_share(clustered, 10, 32, 11, 0.95) <= 0.05
    assert 0.2 <= neighbours.measured_share(even, 10, 32, 11, 0.95) < 1


BODY = [f"This is sentence number {i} of an article, which goes on for a while and ends here." for i in range(4)]
ARTICLE = "<article><h1>The title of it</h1>" + "".join(f"<p>{b}</p>" for b in BODY) + "</article>"
WHOLE = "\n\n".join(["The title of it", *BODY])


@pytest.fixture(scope="module")
def model():
    return html.ArticleModel()


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE.replace("<p>", "<p title=don't>"),
        ARTICLE.replace("<p>", '<p class="x" ">'),
        f"<body><form action=/>{ARTICLE}</form></body>",
        f'<body><div class="no-cookie-notice">{ARTICLE}</div></body>',
        ARTICLE.replace("<p>", '<p title="a > b">'),
    ],
)
def test_pages_with_odd_markup_keep_their_article(model, page):
    assert model.extract(page) == WHOLE


def test_extraction_travels_by_value(model):
    # Executors without this package get everything with the function.
    assert b"_marks" in cloudpickle.dumps(html.blocks)
