"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key, divided by its quality weight; taking
documents in ascending key order is weighted sampling without replacement
(Efraimidis and Spirakis). A source whose budget exceeds its size is first
taken whole as often as it fits (complete epochs); the remaining budget takes
the documents with the smallest keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.stages import lookup, set_aside, stored
from marketlake.llm.texts import WORD_PATTERN

# Weights of the sources in code-point order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

# Times that a source is taken at most.
MAX_EPOCHS = 3

# Ranges into which the keys of a source are counted to find its last document.
_KEY_RANGES = 1 << 16

# Columns that the mix adds on its way.
_OWN_COLUMNS = ("_key", "_range", "_source", "_epochs", "_rest", "_cut")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: texts with many markup symbols and exclamation marks weigh less."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    share = marks / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.05), F.coalesce(1 - 8 * share, F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target of each source: (source, source_size) in, target (double) added.

    The targets share the sum of all sizes by weight; a source stops at
    ``max_epochs`` times its size and the others share the excess by weight.
    With the sources ordered by limit / weight, the capped ones come first,
    so one running sum finds the common share. There is one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    limited = ranked.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Share per unit of weight if this source and all later ones stay below their limits.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    shares = limited.withColumn("_share", share)
    fits = F.when(F.col("_share") * F.col("_weight") <= F.col("_limit"), F.col("_share"))
    common = F.coalesce(F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0))
    return shares.withColumn("_common", common).select(
        "source", "source_size", F.least("_limit", F.col("_common") * F.col("_weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 11,
) -> DataFrame:
    """``docs`` with size, source_size, target (of its source) and taken (words the mix takes, repeats counted).

    ``quality`` is a positive weight per document, by default from its text.
    In the last, fractional epoch documents are taken whole up to the one in
    which the budget ends; of that one only the words that still fit are taken.
    Keys depend on doc_id, source and size only, and on the text of rows without
    doc_id, so reruns agree and repeated rows share one fate: if the budget ends
    among them, each gets the same number of words, and less than one word per
    row is left over. A null source is a source of its own, last in order; a null text has
    size 0. Columns of the same names are replaced.

    No source is gathered in one task: its keys are counted in ranges, and only
    the range in which the budget ends is sorted.
    """
    docs, back = set_aside(docs, _OWN_COLUMNS)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))  # null, and without effect on the hash, for all others
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", "size", unnamed), 11) + 1) / float(1 << 53)
    sized = docs.withColumn("size", word_count(F.col("text")))
    keyed = sized.withColumn("_key", -F.log(uniform) / (text_weight(F.col("text")) if quality is None else quality))
    slim = stored(
        keyed.select("source", "size", "_key", F.floor((1 - F.exp(-F.col("_key"))) * _KEY_RANGES).alias("_range"))
    )
    ranges = stored(slim.groupBy("source", "_range").agg(F.sum("size").alias("_size")))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs))).otherwise(0)
    budgets = stored(
        targets.withColumn("_epochs", epochs.cast("long"))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumnRenamed("source", "_source")
    )
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    running = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_range = (
        ranges.withColumn("_end", F.sum("_size").over(running))
        .join(budgets, same_source)
        .filter((F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("_size") <= F.col("_rest")) & (F.col("_size") > 0))
        .select("_source", F.col("_range").alias("_last"), (F.col("_end") - F.col("_size")).alias("_begin"), "_rest")
    )
    in_order = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_keys = (
        slim.join(last_range, same_source & (F.col("_range") == F.col("_last")))
        .groupBy("source", "_source", "_key", "_begin", "_rest")
        .agg(F.sum("size").alias("_size"), F.count("*").alias("_rows"))
        .withColumn("_end", F.col("_begin") + F.sum("_size").over(in_order))
        .filter(F.col("_end") > F.col("_rest"))
        .groupBy(F.col("_source").alias("_of"))
        .agg(F.min(F.struct("_key", F.floor((F.col("_rest") - F.col("_end") + F.col("_size")) / F.col("_rows")).alias("words"))).alias("_cut"))
    )
    plan = stored(budgets.join(last_keys, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"))
    once_more = F.when(F.col("_key") < F.col("_cut._key"), F.col("size")).when(F.col("_key") == F.col("_cut._key"), F.least("size", F.col("_cut.words"))).otherwise(0)
    added = ("source_size", "target", "taken")
    return (
        keyed.drop(*added)
        .join(lookup(plan), same_source, "left")
        .withColumn("taken", F.col("size") * F.col("_epochs") + once_more)
        .select(*[c for c in docs.columns if c not in (*added, "size")], "size", *added)
        .withColumnsRenamed(back)
    )
