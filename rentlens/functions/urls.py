"""Column functions over URLs, built from Spark built-ins (no Python per row).

The crawl stores request URLs as text; these helpers read query parameters,
hosts and posting ids out of them and bring equivalent URLs to one canonical
spelling so that de-duplication and anti-joins compare like with like.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*"
# Characters that stay as they are when a URL is percent-encoded: RFC 3986
# unreserved and reserved characters, plus '%' so existing escapes survive.
_URL_SAFE_CLASS = "[A-Za-z0-9\\-._~!$&'()*+,;=:@/?\\[\\]%]"
_URL_SAFE_CHAR = "^" + _URL_SAFE_CLASS + "$"
# Text made only of safe characters whose escapes already use upper-case hex.
_ALREADY_SAFE = "^(?:[A-Za-z0-9\\-._~!$&'()*+,;=:@/?\\[\\]]|%[0-9A-F]{2})*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_fragment(url: Column | str) -> Column:
    """The URL without its ``#fragment``."""
    return F.regexp_replace(_col(url), "#.*$", "")


def query_param(url: Column | str, name: str) -> Column:
    """Value of the first ``name=`` query parameter ('&'-separated); NULL if absent."""
    query = F.regexp_extract(strip_fragment(url), "\\?(.*)$", 1)
    pattern = "(?:^|&)" + name + "=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def page_number(url: Column | str, name: str = "page") -> Column:
    """The ``page`` query parameter read as an int; NULL when absent or not an integer."""
    value = query_param(url, name)
    return F.when(value.rlike("^[+-]?[0-9]+$"), value).try_cast("int")


def url_host(url: Column | str) -> Column:
    """Lower-cased host of an absolute URL (no user info or port); NULL if none."""
    host = F.regexp_extract(
        _col(url), "^" + _SCHEME + "://(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.when(host != "", F.lower(host))


def in_domain(host: Column | str, domain: str) -> Column:
    """True when ``host`` is ``domain`` or one of its subdomains."""
    h = _col(host)
    d = domain.lower()
    return (h == d) | h.endswith("." + d)


def posting_id_from_url(url: Column | str) -> Column:
    """Digits that end the URL path just before ``.html``; NULL if there are none."""
    path = F.regexp_extract(_col(url), "^[^?#]*", 0)
    digits = F.regexp_extract(path, "([0-9]+)\\.html$", 1)
    return F.when(digits != "", digits)


def percent_encode(text: Column | str) -> Column:
    """Percent-encode (as UTF-8) every character that is not URL-safe.

    Spaces, non-ASCII and other unsafe characters become ``%XX`` escapes;
    existing escapes are kept, and their hex digits upper-cased. Text that
    needs no change (the common case for stored URLs) is returned as it is
    after one pattern test, without the per-character pass.
    """
    t = _col(text)
    chars = F.regexp_extract_all(t, F.lit("(?s)."), 0)
    encoded = F.array_join(
        F.transform(
            chars,
            lambda ch: F.when(ch.rlike(_URL_SAFE_CHAR), ch).otherwise(
                F.regexp_replace(F.hex(F.encode(ch, "UTF-8")), "(..)", "%$1")
            ),
        ),
        "",
    )
    parts = F.split(encoded, "%")
    upper_escapes = F.transform(
        parts,
        lambda p, i: F.when(
            (i > 0) & p.rlike("^[0-9a-fA-F]{2}"),
            F.concat(F.upper(F.substring(p, 1, 2)), F.substring(p, 3, 1 << 30)),
        ).otherwise(p),
    )
    return F.when(t.rlike(_ALREADY_SAFE), t).otherwise(F.array_join(upper_escapes, "%"))


def sort_query(query: Column | str) -> Column:
    """'&'-separated parameters sorted by name, then value (byte order)."""
    params = F.split(_col(query), "&")
    keyed = F.transform(
        params,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, 1 << 30))
            .otherwise(F.lit(""))
            .alias("value"),
            p.alias("raw"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["raw"]), "&")


def canonical_url(url: Column | str) -> Column:
    """One spelling per equivalent request URL.

    Scheme and host lower-cased, fragment removed, query parameters sorted by
    name then value, path and query percent-encoded as UTF-8 with existing
    escapes kept (hex upper-cased). An empty query loses its '?'.
    """
    u = strip_fragment(url)
    pattern = "^(" + _SCHEME + ")://([^/?]*)([^?]*)(?:\\?(.*))?$"
    scheme = F.lower(F.regexp_extract(u, pattern, 1))
    authority = F.lower(F.regexp_extract(u, pattern, 2))
    path = percent_encode(F.regexp_extract(u, pattern, 3))
    query = percent_encode(F.regexp_extract(u, pattern, 4))
    with_query = F.when(query != "", F.concat(F.lit("?"), sort_query(query))).otherwise(
        F.lit("")
    )
    return F.when(
        u.rlike(pattern), F.concat(scheme, F.lit("://"), authority, path, with_query)
    )


def with_canonical_url(df, url: str, alias: str):
    """``df`` plus ``alias``, the :func:`canonical_url` of column ``url``.

    The same result as :func:`canonical_url`, computed in stages whose
    outputs the next stage reads several times, so each regular expression
    runs once per row instead of once per use.
    """
    pattern = "^(" + _SCHEME + ")://([^/?]*)([^?]*)(?:\\?(.*))?$"
    cols = [c for c in df.columns if c != alias]
    s1 = df.withColumn("_u", strip_fragment(url))
    s2 = s1.select(
        *cols,
        F.col("_u").rlike(pattern).alias("_ok"),
        F.lower(F.regexp_extract("_u", pattern, 1)).alias("_scheme"),
        F.lower(F.regexp_extract("_u", pattern, 2)).alias("_auth"),
        F.regexp_extract("_u", pattern, 3).alias("_path"),
        F.regexp_extract("_u", pattern, 4).alias("_query"),
    )
    s3 = s2.select(
        *cols, "_ok", "_scheme", "_auth",
        percent_encode("_path").alias("_path"),
        percent_encode("_query").alias("_query"),
    )
    with_query = F.when(F.col("_query") != "", F.concat(F.lit("?"), sort_query("_query"))).otherwise(F.lit(""))
    canon = F.when(
        F.col("_ok"), F.concat("_scheme", F.lit("://"), "_auth", "_path", with_query)
    )
    return s3.select(*cols, canon.alias(alias))
