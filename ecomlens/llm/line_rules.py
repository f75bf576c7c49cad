"""Quality rules: text statistics, and lines that many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecomlens.llm.tables import saved

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"

# A line is boilerplate if more than this percentage of a host's different texts share it, and
# more than this many of them.
MAX_PERCENT_PER_LINE = 1
MAX_TEXTS_PER_LINE = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where functions of arrays use it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window which occurs at least twice in ``words``."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - 3), lambda i: F.struct(
            F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]).alias("h"), i.alias("i")))

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, k: F.coalesce(w["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
                         | F.coalesce(w["h"] == F.get(ordered, k + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda w: w["i"]))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(at, start, lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")),
                           lambda s: s["n"])

    counted = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(F.sort_array(windows(h)), lambda o: covered(places(o))))
    return F.when(F.size(words) >= 4, counted).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text as a struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return F.struct(
        F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(words, repeated_words).alias("n_repeat_words"))


def _host() -> Column:
    return F.xxhash64(F.col("source").isNull(), F.col("source"))


def _text_key() -> Column:
    """Key of a text within its host; rows without a source are one host."""
    return F.xxhash64(_host(), F.col("text"))


def _plain(line: Column) -> Column:
    """A line as it is compared: lower-cased, with digits as 0 and white space collapsed."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, "[0-9]", "0")), f"[{SPACE}]+", " "))


def _keepers(held: DataFrame) -> DataFrame:
    """(line, text_key) of the one text that keeps each shared line.

    ``held`` has the shared lines of the texts that pass the other rules: line, text_key,
    words, and needed, the words of shared lines that the text must keep so as not to be
    depleted. In each round every line goes to a text that survives already, or else to the
    one with the smallest key. Keys are hashes, so long chains of texts that share lines break
    up at many places at once, and the number of rounds grows with the logarithm of their length. Texts that got what they need survive and keep their lines; the
    other lines are given out again, without texts that can no longer get enough. The smallest
    key of a round always gets all it asks for, so the rounds end: then each line has a surviving
    holder, or no holder could survive even with all lines that are still free.
    """
    kept = []
    while True:
        first = held.groupBy("line").agg(F.min(F.struct(F.col("needed") > 0, "text_key"))["text_key"].alias("keeper"))
        got = held.join(first, "line").withColumn("got", F.col("keeper") == F.col("text_key"))
        sums = got.groupBy("text_key").agg(F.sum(F.when(F.col("got"), F.col("words")).otherwise(0)).alias("won"))
        given = saved(got.drop("keeper").join(sums, "text_key").withColumn("survives", F.col("won") >= F.col("needed")), "given-lines")
        kept.append(given.filter("got and survives").select("line", "text_key"))
        free = given.join(kept[-1].select("line"), "line", "left_anti")
        most = free.groupBy("text_key").agg(F.sum("words").alias("most"))
        free = free.withColumn("needed", F.when(F.col("survives"), 0).otherwise(F.col("needed"))).join(most, "text_key")
        held = saved(free.filter("most >= needed").select(*held.columns), "free-lines")
        if held.isEmpty():
            return reduce(DataFrame.unionAll, kept)


def lost_lines(docs: DataFrame, texts: DataFrame, max_percent: float = MAX_PERCENT_PER_LINE,
               max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """(text_key, lost, lines): the boilerplate of each text that has some, as words and line hashes.

    A line is boilerplate if more than ``max_percent`` percent of the different texts of its
    ``source`` hold it, and more than ``max_texts`` of them; exact copies of a document count
    once. One text keeps the line, chosen among those that survive with it. ``texts`` has host,
    text_key, n_words and base_failed of each different text.
    """
    lines = (docs.select(_host().alias("host"), _text_key().alias("text_key"), F.explode(F.split("text", "\n")).alias("line"))
                 .select("host", "text_key", _plain(F.col("line")).alias("line")).filter("line != ''")
                 .select("host", "text_key", F.xxhash64("host", "line").alias("line"),
                         (F.length("line") - F.length(F.translate("line", " ", "")) + 1).cast("long").alias("words"))
                 .groupBy("host", "line", "text_key").agg((F.max("words") * F.count("*")).alias("words")))
    lines = saved(lines, "text-lines")
    # Smaller hosts have the limit max_texts.
    limits = texts.groupBy("host").agg((F.count("*") * max_percent / 100).alias("limit")).filter(F.col("limit") > max_texts)
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") > max_texts)
                   .join(limits, "host", "left").filter("limit is null or texts > limit").select("host", "line"))
    shared = saved(lines.join(common, ["host", "line"]).drop("host"), "shared-lines")
    sums = shared.groupBy("text_key").agg(F.sum("words").alias("shared"))
    needed = texts.filter("not base_failed").join(sums, "text_key").select("text_key", (F.col("shared") - F.floor(F.col("n_words") / 2)).alias("needed"))
    keepers = _keepers(shared.join(needed, "text_key"))
    return (shared.join(keepers, ["line", "text_key"], "left_anti")
                  .groupBy("text_key").agg(F.sum("words").alias("lost"), F.collect_list("line").alias("lines")))


def _verdicts(docs: DataFrame, min_words: int, max_repeated: int, max_percent: float, max_texts: int) -> DataFrame:
    """doc_id, text_key, statistics ``s``, base_failed, depleted and the hashes of lost ``lines`` for every row."""
    failed = (F.col("s.n_words") < min_words) | (100 * F.col("s.n_repeat_words") > max_repeated * F.col("s.n_words"))
    rows = saved(docs.select("doc_id", _host().alias("host"), _text_key().alias("text_key"), text_statistics(F.col("text")).alias("s")),
                 "text-statistics").withColumn("base_failed", failed)
    texts = rows.select("host", "text_key", "s.n_words", "base_failed").dropDuplicates(["text_key"])
    return (rows.join(lost_lines(docs, texts, max_percent, max_texts), "text_key", "left")
                .withColumn("depleted", F.coalesce(2 * F.col("lost") > F.col("s.n_words"), F.lit(False))))


def judged(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, max_percent: float = MAX_PERCENT_PER_LINE,
           max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """Statistics and verdict of the quality rules for every row of ``docs``.

    ``docs`` needs doc_id, text and source. Returns doc_id, the five columns of
    ``text_statistics``, base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated 3-word windows), depleted (boilerplate lines
    made up more than half of the text) and kept (neither).

    A null text has no words and fails. Repeated rows get equal verdicts. Rows without a
    source are judged as one host. An empty table gives no rows.
    """
    rows = _verdicts(docs, min_words, max_repeated, max_percent, max_texts)
    return rows.select("doc_id", "s.*", "base_failed", "depleted", (~F.col("base_failed") & ~F.col("depleted")).alias("kept"))


def passing(docs: DataFrame, min_words: int = 50, max_repeated: int = 50, max_percent: float = MAX_PERCENT_PER_LINE,
            max_texts: int = MAX_TEXTS_PER_LINE) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, without their boilerplate lines.

    The other lines stay as they are and in order; ``n_chars`` is counted anew where lines
    went.
    """
    good = (_verdicts(docs, min_words, max_repeated, max_percent, max_texts).filter("not base_failed and not depleted")
            .select(F.col("text_key").alias("k"), F.col("lines").alias("_lost")).dropDuplicates(["k"]))
    rows = docs.select(F.struct("*").alias("row"), _text_key().alias("t")).join(good, F.col("t") == F.col("k")).select("row.*", "_lost")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_lost", F.xxhash64(_host(), _plain(line))))
    rows = rows.withColumn("_text", F.when(F.col("_lost").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")))
    changed = {"text": F.col("_text").alias("text")}
    if "n_chars" in docs.columns:
        count = F.when(F.col("_lost").isNull(), F.col("n_chars")).otherwise(F.length("_text"))
        changed["n_chars"] = count.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return rows.select(*[changed.get(c, F.col(f"`{c}`")) for c in docs.columns])
