"""Personal data in texts: fixed patterns, and identifiers found by their context.

Fixed patterns give the seed entities: e-mail and IP addresses, payment card
numbers and phone numbers. The rest is bootstrapped over the whole corpus. The
words before an entity are a lexical pattern, and a pattern is worth as much as
the share of its identifiers (tokens with a digit or an at sign) that are known
entities. In every round a pattern takes the mean score of its identifiers, and an
identifier the best score of its trusted patterns, those with a high score and enough
support. Identifiers in the context of trusted patterns are added to the spans of the
seeds, also where their pattern never stands before a seed.

All of it is Spark SQL. Only identifiers are exploded into rows, and patterns are
counted before they are shuffled. Null and empty texts have no spans, very long ones
are read whole; repeated rows each get their own result, an empty table gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.llm.common import read_table, saved

KINDS = ("email", "ip", "card", "phone")
# Each match starts where the last one ended or where no longer match could
# have begun; possessive repeats keep a search linear in the text's length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IDENTIFIER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
CONTEXT_CHARS = 60
CONTEXT_WORDS = r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$"
ROUNDS = 3
MIN_SCORE = 0.8
MIN_DOCUMENTS = 5
BLOCK = 256
MATCHES = "array<struct<at:int,end:int,found:string,before:string>>"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into pieces of ``BLOCK`` elements."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(items, b * BLOCK + 1, BLOCK))


def _running(blocks: Column) -> Column:
    """Give every match in the blocks its offsets; ``skip`` is the length of the text before it.

    Arrays grow by one element at a time within a block only, which keeps a text
    with very many matches from copying all earlier ones for each.
    """
    size = lambda s: s["skip"] + F.length(s["found"])
    starts = F.aggregate(blocks, F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("all")),
                         lambda done, b: F.struct(
                             (done["next"] + F.aggregate(b, F.lit(0), lambda n, s: n + size(s))).alias("next"),
                             F.concat(done["all"], F.array(done["next"])).alias("all")))["all"]

    def add(done: Column, s: Column) -> Column:
        at, end = done["next"] + s["skip"], done["next"] + size(s)
        return F.struct(end.alias("next"), F.concat(done["all"], F.array(F.struct(
            at.alias("at"), end.alias("end"), s["found"].alias("found"), s["before"].alias("before")))).alias("all"))

    return F.flatten(F.transform(F.arrays_zip(blocks.alias("items"), starts.alias("start")), lambda b: F.aggregate(
        b["items"], F.struct(b["start"].alias("next"), F.array().cast(MATCHES).alias("all")), add)["all"]))


def _matches(text: Column, pattern: str, context: bool = False) -> Column:
    """All matches with their code point offsets, as (at, end, found, before).

    ``before`` is the text that leads up to a match, where ``context`` asks for it:
    the gap before it, and the two matches before that.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found")),
                     lambda s: s["found"].isNotNull())

    def measured(steps: Column) -> Column:
        earlier = lambda i, back, name: F.get(steps, i - back)[name]
        before = lambda s, i: F.right(F.concat_ws("", earlier(i, 2, "found"), earlier(i, 1, "gap"), earlier(
            i, 1, "found"), s["gap"]), F.lit(CONTEXT_CHARS)) if context else F.lit(None).cast("string")
        return F.transform(steps, lambda s, i: F.struct(
            F.length(s["gap"]).alias("skip"), s["found"].alias("found"), before(s, i).alias("before")))

    placed = _let(_let(_let(steps, measured), _blocks), _running)
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(MATCHES))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    size = F.length(_digits(found))
    return {"email": F.lit(True), "ip": found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
            "card": size.between(16, 19) & F.when(size.between(16, 19), _passes_luhn(_digits(found))),
            "phone": size.between(8, 15)}[kind]


def _valid_spans(kind: str) -> Column:
    """The matches in column ``kind`` that are valid, as (kind, at, end)."""
    return F.transform(F.filter(kind, lambda m: _valid(kind, m["found"])), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["at"].alias("at"), m["end"].alias("end")))


def _joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["at"].cast("string"), s["end"].cast("string"))), ",")


def seed_entities(docs: DataFrame) -> DataFrame:
    """Per row the spans of each fixed pattern, in columns named like the kinds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # A quick look whether a text can hold a kind at all.
    signs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"),
             "card": text.rlike("[0-9][0-9 -]{14}"), "phone": text.contains("+")}
    none = F.array().cast(MATCHES)
    rows = docs.select("doc_id", text.alias("text"), *[
        F.when(signs[k], _matches(text, PATTERNS[k])).otherwise(none).alias(k) for k in KINDS])
    return rows.select("doc_id", "text", *[_valid_spans(k).alias(k) for k in KINDS])


def _identifiers(seeded: DataFrame) -> DataFrame:
    """Identifier tokens outside or inside the seeds, with the two words before them."""
    rows = seeded.filter(F.col("text").rlike("[0-9@]")).select(
        "doc_id", F.concat(*KINDS).alias("seeds"), _matches(F.col("text"), IDENTIFIER, context=True).alias("found"))
    meets = lambda s, at, end: (s["at"] < end) & (s["end"] > at)

    def described(block: Column) -> Column:
        kind = lambda m: F.get(F.filter(block["seeds"], lambda s: meets(s, m["at"], m["end"])), F.lit(0))["kind"]
        return F.transform(block["items"], lambda m: F.struct(
            m["at"].alias("at"), m["end"].alias("end"), F.xxhash64(m["found"]).alias("instance"),
            kind(m).alias("kind"), F.lower(F.regexp_extract(m["before"], CONTEXT_WORDS, 1)).alias("pattern")))

    # Each block of identifiers is held against the seeds in its stretch of text alone.
    near = F.transform(_blocks(F.col("found")), lambda b: F.struct(b.alias("items"), F.filter("seeds", lambda s: meets(
        s, F.get(b, F.lit(0))["at"], F.element_at(b, -1)["end"])).alias("seeds")))
    rows = rows.filter(F.size("found") > 0).select("doc_id", F.explode(F.flatten(F.transform(near, described))).alias("m"))
    return rows.select("doc_id", "m.*").filter("pattern <> ''")


def _pattern_scores(identifiers: DataFrame) -> DataFrame:
    """Trusted patterns with the kind that they stand for.

    A pattern's worth is the mean score of its identifiers. Seeds score 1, an
    identifier found by trusted patterns has the best worth among them, any other 0.
    So a pattern that never stands before a seed is trusted once enough of its
    identifiers were found in an earlier round.
    """
    pairs = saved(identifiers.groupBy("pattern", "instance").agg(
        F.max("kind").alias("kind"), F.approx_count_distinct("doc_id").alias("documents")), "pattern-pairs")
    seed = F.col("kind").isNotNull()
    scores = pairs.filter(seed).groupBy("instance").agg(F.max(F.struct(F.lit(1.0).alias("score"), "kind")).alias("best"))
    known = scores
    for _ in range(ROUNDS):
        patterns = pairs.drop("kind").join(scores, "instance", "left").groupBy("pattern").agg(
            F.avg(F.coalesce("best.score", F.lit(0.0))).alias("score"), F.sum("documents").alias("documents"),
            F.max("best").alias("best")).filter((F.col("score") >= MIN_SCORE) & (F.col("documents") >= MIN_DOCUMENTS))
        patterns = saved(patterns.select("pattern", "score", F.col("best.kind").alias("stands_for")), "patterns")
        found = pairs.join(patterns, "pattern").groupBy("instance").agg(
            F.max(F.struct("score", F.col("stands_for").alias("kind"))).alias("best"))
        scores = known.unionByName(found).groupBy("instance").agg(F.max("best").alias("best"))
    return patterns.select("pattern", "stands_for")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: seeds by kind, their digest, and all spans found."""
    seeded = seed_entities(docs)
    identifiers = saved(_identifiers(seeded), "identifiers")
    patterns = _pattern_scores(identifiers)
    more = identifiers.filter("kind is null").join(patterns, "pattern").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct(F.col("stands_for").alias("kind"), "at", "end"))).alias("more"))
    more = saved(more.withColumnRenamed("doc_id", "id"), "more-spans")
    base = F.concat(*KINDS)
    found = seeded.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], base.alias("base"))
    found = found.join(more, found["doc_id"] == more["id"], "left")
    order = F.array(*map(F.lit, KINDS))
    everything = F.transform(F.sort_array(F.transform(
        F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:string,at:int,end:int>>"))),
        lambda s: F.struct(F.array_position(order, s["kind"]).alias("order"), s["at"].alias("at"),
                           s["end"].alias("end"), s["kind"].alias("kind")))), lambda s: s)
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(everything).alias("spans"))


def document_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return find_personal_data(read_table(spark, table_dir, "documents"))
