"""Column functions on hand-made values, including odd ones."""

from pyspark.sql import functions as F

from rentlens import vocab
from rentlens.functions import text as tx


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_fallback_segment(spark):
    df = spark.createDataFrame(
        [(None, "12 Đường lê lợi, Phường 5"), ("", "x, y"), (None, None), (None, "no comma")],
        "street string, address string",
    )
    got = [r[0] for r in df.select(tx.fallback_segment("street", "address")).collect()]
    assert got == ["12 Đường lê lợi", "", None, "no comma"]


def test_strip_terms_keeps_spaces_and_case(spark):
    assert one(spark, lambda c: tx.strip_terms(c, vocab.WARD_TERMS), "Phường 5") == " 5"
    assert one(spark, lambda c: tx.strip_terms(c, vocab.WARD_TERMS), "Xã Tân Xuân") == " Tân Xuân"
    assert one(spark, lambda c: tx.strip_terms(c, vocab.DISTRICT_TERMS), "Quận Gò Vấp") == " Gò Vấp"
    assert one(spark, lambda c: tx.strip_terms(c, vocab.DISTRICT_TERMS), "Thị Xã Bến Cát") == "Thị Xã Bến Cát"


def test_first_integer(spark):
    cases = {"3 phòng ngủ": 3, "45.5 m²": 45, "1.200 m²": 1, "-- m2": 2, "không rõ": None,
             "99999999999": None, "": None, None: None}
    for text, want in cases.items():
        assert one(spark, tx.first_integer, text) == want, text


def test_scaled_amount(spark):
    f = lambda c: tx.scaled_amount(c, vocab.PRICE_FACTOR)
    assert one(spark, f, "4.5 Triệu") == 4_000_000
    assert one(spark, f, "800 Nghìn") == 800_000_000
    assert one(spark, f, "2148 Triệu") == 2_148_000_000
    assert one(spark, f, "Thỏa thuận") is None


def test_title_case(spark):
    assert one(spark, tx.title_case, " ĐINH tiên  hoàng") == "Đinh Tiên Hoàng"
    assert one(spark, tx.title_case, "12A a-b") == "12a A-b"
    assert one(spark, tx.title_case, "  ") == ""
    assert one(spark, tx.title_case, None) is None
    assert one(spark, tx.title_case, "a b") == "A B"
    assert one(spark, tx.title_case, "a\u001fb") == "A B"


def test_join_text(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(tx.join_text("v")).collect()] == ["a b", "", ""]


def test_tokenize(spark):
    assert one(spark, tx.tokenize, " A  b c ") == ["", "a", "", "b", "c"]
    assert one(spark, tx.tokenize, "") == [""]
    assert one(spark, tx.tokenize, "  ") == []
    assert one(spark, tx.tokenize, "x y") == ["x y"]


def test_stopwords_keep_order_and_repeats(spark):
    f = lambda c: tx.remove_stopwords(c, vocab.STOP_WORDS)
    got = one(spark, f, ["nhà", "có", "và", "nhà", "CÓ", "x,có"], "array<string>")
    assert got == ["nhà", "nhà", "x,có"]


def test_ngrams(spark):
    assert one(spark, lambda c: tx.ngrams(c, 3), ["a", "b", "c", "d"], "array<string>") == ["a b c", "b c d"]
    assert one(spark, lambda c: tx.ngrams(c, 3), ["a", "b"], "array<string>") == []
    assert one(spark, lambda c: tx.ngrams(c, 3), ["", "a", ""], "array<string>") == [" a "]


def literal_tags(text):
    """Brute force: tokenize, drop stop words, build trigrams, search each keyword."""
    stripped = text.lower().rstrip(" \t\n\x0b\f\r")
    if text and not stripped:
        return []
    import re

    toks = re.split("[ \t\n\x0b\f\r]", stripped)
    toks = [t for t in toks if t.lower() not in vocab.STOP_WORDS]
    grams = [" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)]
    keys = [k for names in vocab.AMENITY_LEXICON.values() for k in names]
    return sorted({k for k in keys for g in grams if k.lower() in g})


# Description snippets made up for the test.
TAG_CASES = {
    "Nhà có wifi và máy lạnh": ["máy lạnh", "wifi"],
    "GẦN chợ, gần trường": ["gần"],
    "có wifi": [],
    "nhà có sân rất rộng": [],
    "nhà đẹp,có sân rộng": ["có sân"],
    "bán máy và lạnh lắm": ["máy lạnh"],
    "phòng máy  lạnh mới": [],
    "đừng tủi thân nhé": ["tủ"],
    "nhà này không có wifi": ["wifi"],
}


def test_match_keywords_cases_and_brute_force(spark):
    keys = [k for names in vocab.AMENITY_LEXICON.values() for k in names]
    rows = [(t,) for t in TAG_CASES]
    df = spark.createDataFrame(rows, "t string")
    toks = df.select("t", tx.remove_stopwords(tx.tokenize("t"), vocab.STOP_WORDS).alias("tok"))
    got = {r["t"]: r["tags"] for r in toks.select("t", tx.match_keywords("tok", keys).alias("tags")).collect()}
    for text, want in TAG_CASES.items():
        assert got[text] == want, text
        assert got[text] == literal_tags(text), text


def test_stated_amount_reads_units_and_decimals(spark):
    from rentlens import vocab
    from rentlens.functions.text import stated_amount

    texts = {"130 Nghìn": 130_000, "1 Triệu/tháng": 1_000_000, "4.5 Triệu": 4_500_000, "2,5 Tỷ": 2_500_000_000, "1.200 Nghìn": 1_200_000, "Thỏa thuận": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r["t"]: r["n"] for r in df.select("t", stated_amount("t", vocab.PRICE_UNITS).alias("n")).collect()}
    assert found == texts


def test_a_tag_without_amenity_is_kept_for_the_checks(spark):
    from rentlens.plans.listing import post_amenity_bridge

    tags = spark.createDataFrame([("1", ["pool", "gone"]), (None, ["pool"])], "post_id string, amenities array<string>")
    amenity = spark.createDataFrame([("pool", "AM1")], "amenity_name string, amenity_id string")
    assert {(r[0], r[1], r[2]) for r in post_amenity_bridge(tags, amenity, 1).collect()} == {("1", "AM1", "pool"), ("1", None, "gone")}
