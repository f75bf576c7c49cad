"""Personal data in texts: fixed patterns, and contexts learned from what those find.

E-mail addresses, IP addresses, payment card and phone numbers are found by pattern. They are
the seeds of a bootstrapped search: the words before a seed and the seed's shape form a
lexical pattern, patterns and the values that occur in them form a graph, and trust spreads
over it in rounds. Values that no fixed pattern accepts but that stand in highly trusted
patterns are reported too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved
from ecomlens.operators.marks import marked

# The kinds in reporting order.
KINDS = ["email", "ip", "card", "phone"]

# Each expression finds the leftmost longest candidates of its kind. The look-behinds and
# possessive quantifiers only spare the matcher starts and retries that cannot succeed.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"
TOKENS = "array<struct<start:bigint,end:bigint,value:string,before:string>>"

# What may be personal data if its context says so: an address, plain or spelt out, or a number
# of at least seven digits with up to three separators between two.
CANDIDATE = (r"(?<![^\x20\x09-\x0D@])[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++"
             r"|(?<![\p{L}0-9._-])[\p{L}0-9._-]++\x20[\[(]?(?:at|AT)[\])]?\x20[\p{L}0-9-]++(?:\x20[\[(]?(?:dot|DOT)[\])]?\x20[\p{L}0-9-]++)++"
             r"|(?<![0-9])[+(]{0,2}[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+")
MAYBE = r"@|[ (\[](?:dot|DOT)[ )\]]|[0-9](?:[\x20().-]{0,3}+[0-9]){6}"

# Matches whose places are added up together.
CHUNK = 256


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def _collected(text: Column, pattern: str, kind: str, make: Callable[[Column, Column, Column], Column]) -> Column:
    """What ``make(pair, start, end)``, an array of type ``kind``, gives for each match of ``pattern``, in one array.

    A pair is a match and the gap before it. Gaps and matches add up to the text, so their
    lengths give every position in code points. They are added up in chunks, so a text full of
    matches takes time in proportion to its length.
    """
    def length(pair: Column) -> Column:
        return (F.length(pair["gap"]) + F.coalesce(F.length(pair["match"]), F.lit(0))).cast("long")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        found = F.when(pair["match"].isNotNull(), make(pair, start, start + F.length(pair["match"]))).otherwise(F.array().cast(kind))
        return F.struct((state["at"] + length(pair)).alias("at"), F.concat(state["found"], found.cast(kind)).cast(kind).alias("found"))

    def places(pairs: Column) -> Column:
        last = F.floor((F.size(pairs) - 1) / CHUNK).cast("int")
        chunks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(pairs, k * CHUNK + 1, F.lit(CHUNK)))
        none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<bigint>").alias("starts"))
        starts = F.aggregate(chunks, none, lambda s, c: F.struct(
            (s["at"] + F.aggregate(c, F.lit(0).cast("long"), lambda t, pair: t + length(pair))).alias("at"),
            F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])
        return F.flatten(F.zip_with(chunks, starts, lambda c, at: F.aggregate(
            c, F.struct(at.alias("at"), F.array().cast(kind).alias("found")), step, lambda s: s["found"])))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(F.array(pairs), places)[0]  # the pairs are made once


def _matches(text: Column, kind: int, pattern: str, accepted: Callable[[Column], Column]) -> Column:
    """Spans of the accepted matches, in order, as code-point positions."""
    def span(pair: Column, start: Column, end: Column) -> Column:
        one = F.array(F.struct(F.lit(kind).alias("kind"), start.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.when(accepted(pair["match"]), one).otherwise(F.array().cast(SPANS))

    return _collected(text, pattern, SPANS, span)


def fixed_spans(text: Column) -> Column:
    """All spans that the fixed patterns accept, by kind, then start.

    Matches of a kind do not overlap. A match that fails its check (an IP part above 255, a
    card number without 16 to 19 digits and a valid check digit, a phone number without 8 to
    15 digits) is dropped, and the search goes on after it.
    """
    def digits(m: Column) -> Column:
        return F.translate(m, " ().+-", "")

    none = F.array().cast(SPANS)
    email = F.when(F.contains(text, F.lit("@")), _matches(text, 0, EMAIL, lambda m: F.lit(True))).otherwise(none)
    ip = _matches(text, 1, IP, lambda m: m.rlike(rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}$"))
    card = _matches(text, 2, CARD, lambda m: F.length(digits(m)).between(16, 19) & passes_luhn(digits(m)))
    phone = F.when(F.contains(text, F.lit("+")), _matches(text, 3, PHONE, lambda m: F.length(digits(m)).between(8, 15))).otherwise(none)
    numbers = F.when(text.rlike("[0-9]{2}|[0-9][.\x20-][0-9]"), F.concat(ip, card)).otherwise(none)
    return F.concat(email, numbers, phone)


def candidates(text: Column) -> Column:
    """Everything that CANDIDATE matches: value, span and the word before it, lower-cased, without outer punctuation."""
    def token(pair: Column, start: Column, end: Column) -> Column:
        value = F.regexp_extract(pair["match"], r"^(?:.*[^.,;:!?)\]>'\"])", 0)
        before = F.regexp_extract(F.right(pair["gap"], F.lit(40)), r"([\p{L}0-9]+)[^\p{L}0-9]*$", 1)
        return F.array(F.struct(start.cast("long").alias("start"), (start + F.length(value)).cast("long").alias("end"),
                                value.alias("value"), F.lower(before).alias("before")))

    return F.when(text.rlike(MAYBE), _collected(text, CANDIDATE, TOKENS, token)).otherwise(F.array().cast(TOKENS))


def learned_spans(found: DataFrame, rounds: int = 3, least_seeds: int = 5, trust: float = 0.9) -> DataFrame:
    """(text_key, learned): spans in trusted contexts that no fixed pattern accepts.

    ``found`` has text_key, spans and tokens. A pattern is the word before a token and whether
    the token is a number or an address. Seeds, tokens that lie in a fixed
    span, have trust 1. In each round a pattern's trust is the mean trust of the distinct
    values it holds, and a value's trust is the highest of its patterns with at least
    ``least_seeds`` different seeds. Values are spread over tasks by pattern and value, and
    only sums per pattern meet.
    """
    shape = F.col("value").rlike(r"\p{L}")
    kind = F.filter("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    kind = F.get(kind, F.lit(0))["kind"]
    tokens = (found.select("text_key", "spans", F.explode("tokens").alias("t")).select("text_key", "spans", "t.*")
                   .select("text_key", "start", "end", "value", F.xxhash64("before", shape).alias("pattern"), kind.alias("kind")))
    tokens = saved(tokens.filter("before != ''"), "identifier-tokens")
    edges = tokens.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    values = edges.groupBy("value").agg(F.max(F.col("kind").isNotNull().cast("double")).alias("trust"))

    def patterns(values: DataFrame) -> DataFrame:
        return (edges.join(values, "value").groupBy("pattern")
                     .agg(F.avg("trust").alias("pattern_trust"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("as_kind"))
                     .filter(F.col("seeds") >= least_seeds))

    for _ in range(rounds - 1):
        best = edges.join(patterns(values), "pattern").groupBy("value").agg(F.max("pattern_trust").alias("best"))
        values = values.join(best, "value", "left").select(
            "value", F.when(F.col("trust") == 1, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("trust"))
    trusted = patterns(values).filter(F.col("pattern_trust") >= trust).select("pattern", "as_kind")
    span = F.struct(F.col("as_kind").cast("int").alias("kind"), "start", "end")
    return (tokens.filter("kind is null").join(trusted, "pattern")
                  .groupBy("text_key").agg(F.collect_set(span).alias("learned")))


def personal_spans(docs: DataFrame, **options) -> DataFrame:
    """doc_id, text_key, base (spans of the fixed patterns) and spans (with the learned ones)
    for every row of ``docs``.

    Spans are structs of kind (index into KINDS), start and end in code points, end exclusive,
    ordered by kind and start. A null text has none. Repeated rows and equal texts get equal
    spans. An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = saved(docs.select("doc_id", F.xxhash64(text).alias("text_key"), fixed_spans(text).alias("spans"),
                              candidates(text).alias("tokens")), "personal-data")
    per_text = found.filter(F.size("tokens") > 0).dropDuplicates(["text_key"])
    learned = learned_spans(per_text, **options)
    every = F.sort_array(F.concat("spans", F.coalesce("learned", F.array().cast(SPANS))))
    return found.join(learned, "text_key", "left").select("doc_id", "text_key", F.col("spans").alias("base"), every.alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the
    first counts and the rest of the later one goes with it."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        new = F.array(F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")), names[s["kind"]])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts"))

    def joined(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, begin, step, joined)).otherwise(text)


def without_personal_data(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted anew; all rows stay."""
    spans = saved(personal_spans(docs, **options).filter(F.size("spans") > 0).groupBy(F.col("text_key").alias("k"))
                  .agg(F.first("spans").alias("_spans")), "text-spans")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("k"))
    # Texts without personal data stay in the task that reads them.
    rows = marked(rows, spans, ["k"])
    none = F.lit(None).cast(SPANS).alias("_spans")
    rows = (rows.filter("not marked").select("row.*", none)
                .unionAll(rows.filter("marked").join(spans, "k", "left").select("row.*", "_spans")))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_spans")))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rows.select(*[changed.get(c, F.col(f"`{c}`")) for c in docs.columns])
