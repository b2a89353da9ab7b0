"""Column functions for cleaning listing text, all built from Spark built-ins.

Each function maps Columns to a Column, so they stay inside whole-stage code
generation and compose in a single ``select``.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the project's tokenizer splits on: space, tab, LF, VT, FF, CR.
_SPLIT_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# Unicode whitespace plus the separators U+001C..U+001F, which Python also
# treats as word breaks.
_UNICODE_SPACE_RUN = "(?U)[\\s\\x1c-\\x1f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fallback_segment(value: Column | str, source: Column | str, sep: str = ",") -> Column:
    """``value``, or when it is NULL the part of ``source`` before the first ``sep``.

    A source without ``sep`` is used whole; an empty ``value`` is kept.
    """
    return F.coalesce(_col(value), F.substring_index(_col(source), sep, 1))


def strip_terms(value: Column | str, terms: Iterable[str]) -> Column:
    """Delete every occurrence of each term, in order, case-sensitively, untrimmed."""
    out = _col(value)
    for term in terms:
        out = F.replace(out, F.lit(term), F.lit(""))
    return out


def first_integer(value: Column | str) -> Column:
    """The first run of ASCII digits as an int; NULL if none or above the int range."""
    digits = F.regexp_extract(_col(value), "[0-9]+", 0)
    return F.when(digits != "", digits).try_cast("int")


def scaled_amount(value: Column | str, factor: int) -> Column:
    """``first_integer(value) * factor`` as a bigint (NULL when there is no number)."""
    return F.try_multiply(first_integer(value).cast("long"), F.lit(factor).cast("long"))


def stated_amount(value: Column | str, units: dict[str, int]) -> Column:
    """The amount a text states in words, as a bigint: ``4,5 Triệu`` is 4,500,000.

    ``units`` maps lower-case unit names to their size. Groups of three digits after a
    dot or comma are thousands, other digits there are decimals. NULL without a unit.
    """
    text = F.lower(value)
    pattern = f"([0-9][0-9.,]*)\\s*({'|'.join(units)})"
    number, unit = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    grouped = number.rlike("^[0-9]{1,3}([.,][0-9]{3})+$")
    plain = F.when(grouped, F.regexp_replace(number, "[.,]", "")).otherwise(F.translate(number, ",", "."))
    size = F.coalesce(*(F.when(unit == name, F.lit(n)) for name, n in units.items()))
    return F.round(plain.try_cast("double") * size).cast("long")


def title_case(value: Column | str) -> Column:
    """Trim, collapse whitespace runs to one space, capitalise each word.

    Words are separated by Unicode whitespace (and U+001C..U+001F); the first
    character of each is upper-cased and the rest lower-cased. NULL stays NULL.
    """
    collapsed = F.regexp_replace(_col(value), _UNICODE_SPACE_RUN, " ")
    return F.initcap(F.trim(collapsed))


def unicode_trim(value: Column | str) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(_col(value), "(?U)^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$", "")


def normalized_key(value: Column | str) -> Column:
    """Lower-cased, trimmed, with whitespace runs as one space: a comparison key."""
    collapsed = F.regexp_replace(F.lower(_col(value)), "(?U)\\s+", " ")
    return unicode_trim(collapsed)


def composed(value: Column | str) -> Column:
    """Text in Unicode normal form C: letters with accents as single characters.

    Spark has no built-in for this, so Python does it, once per distinct text of an Arrow batch.
    """

    def compose(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        forms = [None if t is None else unicodedata.normalize("NFC", t) for t in coded.dictionary.to_pylist()]
        return pa.array(forms, pa.string()).take(coded.indices)

    return F.arrow_udf(compose, "string")(_col(value))


def strict_int(value: Column | str) -> Column:
    """Text as int when, trimmed, it is an optional sign and ASCII digits in range."""
    trimmed = unicode_trim(value)
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed).try_cast("int")


def join_text(nodes: Column | str, sep: str = " ") -> Column:
    """Join text nodes with ``sep``, skipping NULL elements; NULL or [] gives ''."""
    return F.concat_ws(sep, _col(nodes))


def tokenize(text: Column | str) -> Column:
    """Lower-case and split on every single space, tab, LF, VT, FF or CR.

    Trailing empty tokens are dropped; leading or repeated whitespace leaves
    empty tokens; '' gives [''] and all-whitespace text gives []. NULL stays
    NULL.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, _SPLIT_CLASS + "+$", "")
    tokens = F.split(stripped, _SPLIT_CLASS)
    all_space = lowered.rlike("^" + _SPLIT_CLASS + "+$")
    return F.when(all_space, F.array().cast("array<string>")).otherwise(tokens)


def remove_stopwords(tokens: Column | str, stopwords: Sequence[str]) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats are kept."""
    stop = F.array(*[F.lit(w.lower()) for w in stopwords])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stop, F.lower(t)))


def ngrams(tokens: Column | str, n: int) -> Column:
    """Runs of ``n`` consecutive tokens joined by single spaces; [] if too few tokens.

    Built from ``n`` shifted copies of the token array zipped together, so
    the per-element lambda reads only its own zipped element: the token
    expression is never re-evaluated once per n-gram, even when Catalyst
    inlines it.
    """
    toks = _col(tokens)
    size = F.size(toks)
    zipped = F.arrays_zip(*[F.slice(toks, j + 1, size).alias(f"t{j}") for j in range(n)])
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"t{j}"] for j in range(n)]))
    return F.when(size >= n, F.slice(grams, 1, size - n + 1)).otherwise(
        F.array().cast("array<string>")
    )


def keyword_hits(joined: Column | str, n_tokens: Column | str, keywords: Sequence[str], n: int = 3) -> Column:
    """Keywords that occur, ignoring case, in some ``n``-gram of a token list.

    ``joined`` is the token list joined by single spaces and ``n_tokens`` its
    length. Tokens hold no split characters, so a keyword with ``s`` spaces
    spans ``s + 1`` consecutive tokens. When there are at least ``n`` tokens,
    every run of at most ``n`` tokens lies inside some n-gram, so a keyword
    of at most ``n`` words occurs in an n-gram exactly when it occurs in the
    joined list; longer keywords never match. That avoids building the
    n-grams at all. The result holds each keyword once, sorted in UTF-8 byte
    order (code-point order, which Python's ``sorted`` gives).

    One ``instr`` per keyword, no lambda: the expression compiles with
    whole-stage code generation.
    """
    usable = sorted({k for k in keywords if k.count(" ") < n})
    empty = F.array().cast("array<string>")
    if not usable:
        return empty
    j = _col(joined)
    hits = F.array(*[F.when(F.instr(j, k.lower()) > 0, F.lit(k)) for k in usable])
    found = F.array_except(hits, F.array(F.lit(None).cast("string")))
    return F.when(_col(n_tokens) >= n, found).otherwise(empty)


def match_keywords(tokens: Column | str, keywords: Sequence[str], n: int = 3) -> Column:
    """:func:`keyword_hits` straight from a token array.

    For large inputs stage ``array_join(tokens, ' ')`` and ``size(tokens)``
    in a projection of their own and call :func:`keyword_hits`, so that the
    joined string is built once per row.
    """
    toks = _col(tokens)
    return keyword_hits(F.array_join(toks, " "), F.size(toks), keywords, n)
