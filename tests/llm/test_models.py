import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.llm import html, language, quality, queries, toxicity


@pytest.mark.parametrize(("job", "label", "least"), [("document_quality", "quality", 0.97), ("document_toxicity", "toxic", 0.9)])
def test_scores_on_held_out_documents(spark, sf001, job, label, least):
    found = getattr(queries, job)(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    known = found.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_languages_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] >= 0.97


def test_texts_without_letters_have_no_language(spark):
    model = language.LanguageModel([("the house is on the hill", "en"), ("das Haus steht auf dem Hügel", "de"), ("la maison est là", "fr")])
    docs = spark.createDataFrame([(1, None), (2, "123 !"), (None, "das Haus"), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    assert found == {1: "und", 2: "und", 4: "und", None: "de"}


def test_every_word_lies_in_a_window():
    words, places, text, first = toxicity.windows(pa.array([" ".join(map(str, range(100))), "", "a b"]))
    assert set(places[text == 0].ravel()) - {-1} == set(range(100)) and (text == 1).sum() == 1 and first.max() == 80


def test_article_extraction(spark):
    model = html.ArticleModel()
    pages = list(html.sample_pages(100, seed=99))
    assert sum(model.extract(p) == "\n\n".join(t) for p, t in pages) >= 95
    body = "It is a long and quite ordinary sentence about nothing in particular, as articles have &amp; need."
    page = f"<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title  of\nit</h1><p>{body}<p>{body}</article><footer>&copy; us</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", ""), (4, "w", "<p>")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html.main_texts(rows, model).collect()}
    text = body.replace("&amp;", "&")
    assert found == {1: f"Title of it\n\n{text}\n\n{text}", 2: "", None: "", 4: ""}


def test_code_and_open_heads_hide_no_text():
    code = "<script>for(i=0;i<n;i++)f(i)</script>"
    for page in (f"<body>{code}<p>One</p>{code}<p>Two</p>", "<head><meta charset=utf-8><title>No</title><body><p>One</p><p>Two</p>"):
        assert [line for line, _ in html.blocks(page)] == ["One", "Two"]


def test_quality_learns_from_the_end_of_long_texts():
    same = "A plain line of words.\n" * 70
    good, bad = "The house has two rooms and a garden.\n" * 60, "$$ ## 99 %% 12 @@\n" * 60
    model = quality.QualityModel([(same + good, 1), (same + bad, 0)] * 5)
    assert np.diff(model.score([bad, good]))[0] > 0.5
