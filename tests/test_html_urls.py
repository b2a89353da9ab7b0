"""HTML extraction and URL functions on hand-made pages and links."""


from rentlens import vocab
from rentlens.functions import urls as U

# A detail page made up for the test, shaped like the site's layout.
DETAIL = """<html><body>
<div class="dv-bre"><a>Trang chủ</a><a>Hồ Chí Minh</a><a>Quận 1</a><a>Phường 5</a><a>Đường lê lợi</a></div>
<div class="dv-main-left">
  <div><h1 class="h2-title inhoa">Nhà đẹp &amp; rộng</h1><p class="p-map">12 lê lợi, Phường 5</p></div>
  <div class="dv-bds-ct"><span class="price">12 Triệu/tháng</span><span>45 m²</span><span>3 phòng ngủ</span><span>2 WC</span></div>
  <div><div>Mô tả</div><div>Nhà có wifi<br>và máy lạnh<b>thang máy</b>gần chợ</div></div>
  <div></div><div></div><div></div>
  <div><div></div><div>
    <div><b>05/03/2024</b></div><div><b>05/04/2024</b></div><div><b>Tin thường</b></div><div><b>100001</b></div><div><b>57</b></div>
  </div></div>
</div>
<div class="dv-info-mb"><p><span class="spname"><b>Poster 1</b></span><p>Điện thoại</div>
<script>var t = "<div class='dv-bre'><a>x</a></div>";</script>
</body></html>"""


def test_url_functions(spark):
    rows = [
        ("http://h/p?b=2&a=1#x",),
        ("http://h/p?a=1&b=2",),
        ("HTTPS://WWW.Thuenha.Example/c%c4%83n?page=05&ref=idx",),
        ("https://m.thuenha.example/x-123.html#top",),
        ("https://badthuenha.example/y",),
    ]
    df = spark.createDataFrame(rows, "u string").select(
        "u",
        U.canonical_url("u").alias("c"),
        U.page_number("u").alias("p"),
        U.in_domain(U.url_host("u"), "thuenha.example").alias("on"),
        U.posting_id_from_url("u").alias("pid"),
    )
    got = {r["u"]: r for r in df.collect()}
    assert got["http://h/p?b=2&a=1#x"]["c"] == "http://h/p?a=1&b=2" == got["http://h/p?a=1&b=2"]["c"]
    third = got["HTTPS://WWW.Thuenha.Example/c%c4%83n?page=05&ref=idx"]
    assert third["c"] == "https://www.thuenha.example/c%C4%83n?page=05&ref=idx"
    assert third["p"] == 5 and third["on"]
    fourth = got["https://m.thuenha.example/x-123.html#top"]
    assert fourth["on"] and fourth["pid"] == "123"
    assert not got["https://badthuenha.example/y"]["on"]


def test_canonical_encodes_raw_characters(spark):
    df = spark.createDataFrame([("https://h/căn hộ?b=é&a=1",)], "u string")
    got = df.select(U.canonical_url("u")).first()[0]
    assert got == "https://h/c%C4%83n%20h%E1%BB%99?a=1&b=%C3%A9"


def test_staged_canonical_url_agrees(spark):
    rows = [("http://h/p?b=2&a=1#x",), ("HTTPS://H.Example/c%c4%83n?page=05&ref=idx",),
            ("https://h/căn hộ?b=é&a=1",), ("not a url",), (None,), ("https://h/?",)]
    df = spark.createDataFrame(rows, "u string")
    direct = [r[0] for r in df.select(U.canonical_url("u")).collect()]
    staged = [r[0] for r in U.with_canonical_url(df, "u", "c").select("c").collect()]
    assert direct == staged
