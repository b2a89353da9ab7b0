"""Personal data in texts: fixed formats, and identifiers found by the company they keep.

Four kinds have a format of their own: e-mail addresses, IP addresses, payment card
numbers and phone numbers. They are the seeds of a bootstrap. Every string that looks
like an identifier forms an edge between itself and its context: the name it is assigned
to, or else the two words before it. Contexts that mostly known personal data follow are
trusted; all strings in them are personal data too, though no format describes them, and
count as known in other contexts, until no more are found.

Long random strings assigned to a name are seeds as well, since keys and access tokens
look like that. One alone is not reported: it takes a context that several different ones
follow.

Everything runs as Spark expressions, aggregations and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.common import id_and_text, stored

#: Formats by kind, in order of rank. Look-behinds keep matches from starting inside a run
#: of like characters, where the leftmost match would have started earlier; loops take one
#: character at a time, so that very long runs need no stack.
FORMATS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
        r"(?:(?!\.(?![A-Za-z0-9-]))[A-Za-z0-9.-])*+"
    ),
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": (
        r"(?<![0-9])(?<![0-9][ -])(?=[0-9](?:[ -]?[0-9]){11})[0-9]"
        r"(?:(?![ -](?![0-9]))[0-9 -])*+"
    ),
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a string must look like to take part in the bootstrap, its least digits, and the words before it.
CANDIDATE = r"(?<![\w.@/+-])(?=[A-Za-z_.@/+-]*+[0-9])[\w.@/+-]{5,}\w"
CANDIDATE_DIGITS = 4
CONTEXT = r"([\p{L}]+[^\p{L}]{1,3}[\p{L}]+[^\p{L}]{1,4})$"
ASSIGNMENT = r"([\p{L}_-]+[0-9]*\s?[=:]\s?[\x22\x27]?)$"
#: At least 32 letters and digits, among them six digits and no run of ten letters.
SECRET = r"^(?=(?:[^0-9]*[0-9]){6})(?!.*[A-Za-z]{10})[A-Za-z0-9_+/-]{32,}$"
OTHER = "other"
_ROW = "row"


def _pieces(text: Column, kind: str, pattern: str, when: Column) -> Column:
    """Every match of a pattern with its number and the text since the match before."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def context(gap: Column) -> Column:
        near = F.right(gap, F.lit(60))
        name = F.regexp_extract(near, ASSIGNMENT, 1)
        return F.lower(F.when(name != "", name).otherwise(F.regexp_extract(near, CONTEXT, 1)))

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    rows = F.transform(
        pairs,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(x["gap"]).alias("skipped"),
            context(x["gap"]).alias("context"),
            x["value"].alias("value"),
        ),
    )
    empty = F.array().cast("array<struct<kind:string,nth:int,skipped:int,context:string,value:string>>")
    return F.when(when, rows).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, as the sum of its digits."""
    digits = F.split(F.reverse(_digits(value)), "")
    parts = F.transform(
        digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0))
    )
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid() -> Column:
    """Whether a match is what its kind says, beyond its format."""
    value, n = F.col("value"), F.length(_digits(F.col("value")))
    small = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", n.between(12, 19) & _passes_luhn(value))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .when(F.col("kind") == OTHER, n >= CANDIDATE_DIGITS)
        .otherwise(F.lit(True))
    )


def _matches(docs: DataFrame) -> DataFrame:
    """One row for each document (kind ``row``), and one for each valid match with its span."""
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    when = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": has_digit, "phone": text.contains("+")}
    lists = [_pieces(text, k, p, when[k]) for k, p in FORMATS.items()] + [_pieces(text, OTHER, CANDIDATE, has_digit)]
    head = F.expr(f"array(named_struct('kind', '{_ROW}', 'nth', 0, 'skipped', 0, 'context', '', 'value', ''))")
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.inline(F.concat(head, *lists)))
    rows = rows.filter("value IS NOT NULL")
    # Repeated documents give equal rows: counted here, they don't disturb the running sums.
    rows = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("copies"))
    so_far = Window.partitionBy("doc_id", "version", "kind").orderBy("nth")
    end = F.sum(F.col("skipped") + F.length("value")).over(so_far).cast("int")
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return rows.filter((F.col("kind") == _ROW) | _is_valid()).select(
        "doc_id", "version", "kind", "start", "end", "value", "context", "copies"
    )


def _apart(rows: DataFrame) -> DataFrame:
    """Drop candidates that overlap a match of a fixed format."""
    by_start = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    known = F.col("kind").isin(list(FORMATS))
    upto = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(known, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("upto", upto).withColumn("following", following)
    clash = (F.coalesce("upto", F.lit(0)) > F.col("start")) | (F.coalesce("following", F.col("end")) < F.col("end"))
    return rows.filter((F.col("kind") != OTHER) | ~clash).drop("upto", "following")


def trusted_contexts(rows: DataFrame, least_seeds: int = 5, trust: float = 0.8) -> DataFrame:
    """Contexts that personal data follow in at least a share ``trust`` of the distinct strings after them.

    ``rows`` has kind, value and context. Known are the strings of a fixed format, secrets
    assigned to a name, and strings that another trusted context has; a context never
    vouches for its own. It also
    needs ``least_seeds`` different known strings after it.
    """
    secret = F.col("value").rlike(SECRET) & F.col("context").rlike(ASSIGNMENT)
    edges = rows.filter("context <> ''").groupBy("context", "value").agg(F.max((F.col("kind") != OTHER) | secret).alias("seed"))
    edges = stored(edges, "contexts")
    trusted, before = edges.select("context", F.lit(1).alias("own")).limit(0), 0
    while True:
        times = edges.join(trusted, "context").groupBy("value").agg(F.count("*").alias("times"))
        reached = edges.join(times, "value", "left").join(trusted, "context", "left")
        known = F.col("seed") | (F.coalesce("times", F.lit(0)) > F.coalesce("own", F.lit(0)))
        shares = reached.groupBy("context").agg(F.avg(known.cast("double")).alias("share"), F.count_if(known).alias("seeds"))
        # Contexts stay trusted, as what is known only grows: an equal number means the same ones.
        found = shares.filter((F.col("share") >= trust) & (F.col("seeds") >= least_seeds))
        trusted = stored(found.select("context", F.lit(1).alias("own")), "trusted-contexts")
        now = trusted.count()
        if now == before:
            return trusted.select("context")
        before = now


def find(docs: DataFrame) -> DataFrame:
    """Every piece of personal data: ``(doc_id, version, kind, start, end, value, copies)``.

    ``start`` and ``end`` (exclusive) count code points. ``version`` is a hash of the
    text, which tells documents with one id or none apart; ``copies`` says how many
    equal rows there are. Each document also has a row of kind ``row``, so that none is
    missing. ``docs`` may have any other columns; NULL texts count as empty.
    """
    rows = stored(_apart(_matches(id_and_text(docs))), "personal-data")
    contexts = trusted_contexts(rows.filter(F.col("kind") != _ROW))
    learned = rows.filter(F.col("kind") == OTHER).join(contexts, "context", "left_semi")
    return rows.filter(F.col("kind") != OTHER).unionByName(learned).drop("context")


def spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, version, found)``: all spans of each row in order, as an array of (start, rank, end, kind)."""
    order = F.array_position(F.lit([*FORMATS, OTHER]), F.col("kind"))
    span = F.when(F.col("kind") != _ROW, F.struct("start", order.alias("rank"), "end", "kind"))
    grouped = find(docs).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(span)).alias("found"),
        F.max(F.when(F.col("kind") == _ROW, F.col("copies"))).alias("copies"),
    )
    return grouped.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping pieces are replaced together. All columns and rows stay as they are
    otherwise; a NULL text stays NULL.
    """
    found = spans(docs).filter(F.size("found") > 0).distinct().select(
        F.col("doc_id").alias("_pd_doc"), F.col("version").alias("_pd_version"), F.col("found").alias("_pd_found")
    )
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_pd_doc")) & (F.xxhash64(text) == F.col("_pd_version"))

    def put(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        name = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(span["start"] < done["at"], F.struct(done["text"].alias("text"), F.greatest(done["at"], span["end"]).alias("at"))).otherwise(
            F.struct(F.concat(done["text"], between, name).alias("text"), span["end"].alias("at"))
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    new = F.aggregate("_pd_found", start, put, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    joined = docs.join(found, same, "left")
    changed = F.when(F.col("_pd_found").isNull(), F.col(text_col)).otherwise(new).alias(text_col)
    return joined.select(*(changed if c == text_col else docs[c] for c in docs.columns))
