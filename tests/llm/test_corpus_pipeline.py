import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made-up rows: no letters, an address to mask, and no text at all.
    odd = spark.createDataFrame(
        [(10**6, "12 34", "en", "s", 5), (10**6 + 1, "Write to me@mail.example now, dear readers", "en", "s", 1), (None, None, None, None, None)],
        docs.schema,
    )
    before = docs.limit(200).unionByName(odd).persist()
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["languages"](spark, before, sf001)
    assert kept.columns == docs.columns and kept.count() == 201
    masked = stages["personal data"](spark, kept, sf001)
    assert masked.columns == docs.columns
    assert masked.filter(masked.doc_id == 10**6 + 1).first()["text"] == "Write to <EMAIL> now, dear readers"


def test_missing_and_repeated_ids(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    # Made-up rows: a missing id, one id for two texts, the same row twice, and a benchmark item without an id.
    good, other, twice = "A good text without any id at all", "This one shares its id with numbers", "The very same row is here two times"
    rows = [(None, good), (10**6, other), (10**6, "12 34"), (10**6 + 1, twice), (10**6 + 1, twice), (10**6 + 2, twice), (None, twice), (None, item)]
    odd = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], docs.schema)
    before = docs.limit(200).unionByName(odd).persist()
    stages = dict(corpus_pipeline.STAGES)

    def made(found):
        return sorted((r["doc_id"] or 0, r["text"]) for r in found.collect() if r["doc_id"] is None or r["doc_id"] >= 10**6)

    known = stages["languages"](spark, before, sf001).persist()
    assert made(known) == sorted((i or 0, t) for i, t in rows if t != "12 34")
    single = stages["near duplicates"](spark, known, sf001).persist()
    assert made(single) == sorted([(0, good), (0, item), (10**6, other), (10**6 + 1, twice)])
    assert made(stages["benchmark leaks"](spark, single, sf001)) == [(0, good), (10**6, other), (10**6 + 1, twice)]
