"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecomlens.llm.running import with_running_totals

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>!"


def quality_weight(text: Column) -> Column:
    """1 for plain prose, down to 0.1 for text in which every tenth character is a symbol."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.greatest(F.lit(0.1), 1 - 9 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share ``share``
    times all words in proportion. No target exceeds ``most`` times its source's size; what is
    cut off is shared among the others in the same way until none is above. That fixes one
    common factor: each target is the lower of its limit and factor * weight. Sources are
    ranked by limit / weight, and the factor is the first that the next source can hold.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    before = by_name.rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.select("source", "source_size", turn.alias("weight"), (most * F.col("source_size")).alias("limit"),
                        F.coalesce(F.sum("source_size").over(before), F.lit(0)).alias("source_start"))
    everything = Window.partitionBy()
    ratio = F.col("limit") / F.col("weight")
    ranked = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    full = ranked.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    rows = rows.withColumn("factor", left / open_weight)
    fits = F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.struct(ratio, "factor"))
    rows = rows.withColumn("factor", F.min(fits).over(everything)["factor"])
    target = F.least(F.col("limit"), F.coalesce(F.col("factor") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", "source_start", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document so that every source meets its target.

    A source whose target exceeds its size is taken whole as often as it fits; the rest is a
    sample without replacement in which a document's exponential key, -ln(u) / quality weight,
    decides: documents are taken in key order while the middle of the document lies within
    the budget, so a source misses its target by at most half a document. ``u`` is a hash of
    the document and ``seed``, so reruns agree.

    ``docs`` needs doc_id, text and source. Returns doc_id, text_key (hash of the text),
    source, size (words; null text: 0), source_size, target and copies. Rows without a source
    form a source of their own. Equal rows draw the same key and count one after another.
    Documents without words follow their place in the order. An empty table gives no rows.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       (-F.log(draw) / F.coalesce(quality_weight(F.col("text")), F.lit(1.0))).alias("draw"))
    # Null sources come last in the order of the running totals, as they do among the targets.
    rows = rows.withColumn("unnamed", F.col("source").isNull())
    placed = with_running_totals(rows, ["unnamed", "source", "draw", "doc_id"], {"words_before": "size"})
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of_source")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    middle = F.col("words_before") - F.col("source_start") + F.col("size") / 2
    partly = middle < F.col("target") - whole * F.col("source_size")
    return placed.select("doc_id", "text_key", "source", "size", "source_size", "target",
                         (whole + partly.cast("int")).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it."""
    copies = mix_sources(docs, **options).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                                                 F.col("source").alias("of"), "copies")
    # Equal rows are interchangeable: their copies are added up and one of the rows is repeated.
    copies = copies.groupBy("id", "key", "of").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")).filter("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("i"), F.xxhash64("text").alias("k"), F.col("source").alias("s"))
    same = F.col("i").eqNullSafe(F.col("id")) & (F.col("k") == F.col("key")) & F.col("s").eqNullSafe(F.col("of"))
    single = rows.join(copies.filter("rows = 1"), same)
    repeated = rows.join(copies.filter("rows > 1"), same).dropDuplicates(["i", "k", "s"])
    return (single.unionAll(repeated)
                  .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*"))
