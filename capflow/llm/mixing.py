"""Mixing sources to target weights.

A source's target is its weighted share of the whole mix, held below a multiple of its own
size.  Each target is met by complete passes over the source first; the fraction that is
left is drawn by Efraimidis-Spirakis sampling: every document gets an exponential key,
divided by its quality weight, and the documents with the smallest keys are taken until
their sizes fill the budget.

The running total is found without sorting a source in one place: sizes are summed per
narrow range of keys, the ranges are accumulated, and only the one range in which the
budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.storage import WORD, written

RANGES_PER_DOUBLING = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def reading_quality(text: Column) -> Column:
    """A weight from 0.05 to 1: the squared share of letters among the characters that aren't white space.

    Running text of any script is near 1, tables of figures and markup are far below.  Null
    and blank texts have the least weight.
    """
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    share = letters / F.nullif(F.length(F.regexp_replace(text, r"\s+", "")), F.lit(0))
    return F.greatest(F.lit(0.05), F.least(F.lit(1.0), F.coalesce(share * share, F.lit(0.0))))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``.

    ``sources`` holds one row per source, so this ordering is small.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(cycle)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place + 1))


def source_targets(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Each source gets the same amount per unit of weight, but ``most_passes`` times its size
    at most; what is cut off goes to the others by weight.  With the sources in the order in
    which they reach their limit, the level that spends the whole mix is the greatest of
    "what the limited ones before leave" over "the weight from here on".
    """
    limit = F.col("source_size") * F.lit(float(most_passes))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("level", level)
        .withColumn("target", F.least(limit, F.max("level").over(whole) * F.col("weight")))
        .drop("level")
    )


def sampling_key(identity: Column, quality: Column, seed: int) -> Column:
    """Exponential variate over the quality weight, the same on every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(uniform) / quality


def key_range(key: Column) -> Column:
    """Key ranges of equal ratio, so that none holds much whatever the quality weights."""
    return F.floor(F.log2(key) * RANGES_PER_DOUBLING)


def mixing_plan(sized: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_passes: float = 2.0) -> DataFrame:
    """How each source is taken: (source, source_size, target, passes, cut_range, cut_key).

    ``sized`` has (source, size, key).  A document is taken ``passes`` times, and once more
    if its key lies in a range before ``cut_range``, or in that range up to ``cut_key``; the
    cut is where the running total comes nearest to the target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cyclic_weights(sources, cycle), share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = written(
        targets.withColumn("passes", passes.cast("int")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets"
    )
    in_order = Window.partitionBy("source").orderBy("range")
    ranges = (
        sized.groupBy("source", key_range(F.col("key")).alias("range"))
        .agg(F.sum("size").alias("range_size"))
        .withColumn("upto", F.sum("range_size").over(in_order))
        .withColumn("before", F.col("upto") - F.col("range_size"))
    )
    named = targets.select(F.col("source").alias("of"), "rest")
    cuts = written(
        ranges.join(named, F.col("source").eqNullSafe(F.col("of")))
        .where("before < rest and rest <= upto")
        .select("of", F.col("range").alias("cut_range"), "before", "rest"),
        "mix-cuts",
    )
    by_key = Window.partitionBy("of").orderBy("key")
    last = (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("of")) & (key_range(F.col("key")) == F.col("cut_range")))
        .withColumn("miss", F.abs(F.col("before") + F.sum("size").over(by_key) - F.col("rest")))
        .groupBy("of", "cut_range")
        .agg(F.min(F.struct("miss", "key")).alias("best"), F.first(F.col("rest") - F.col("before")).alias("miss_without"))
        .select("of", "cut_range", F.when(F.col("best.miss") <= F.col("miss_without"), F.col("best.key")).otherwise(0.0).alias("cut_key"))
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest", "weight")
    return written(plan, "mix-plan")


def times_taken(key: Column, plan: Column) -> Column:
    """How often a document is taken, by its key and its source's plan row."""
    place = key_range(key)
    extra = (place < plan["cut_range"]) | ((place == plan["cut_range"]) & (key <= plan["cut_key"]))
    return plan["passes"] + F.coalesce(extra, F.lit(False)).cast("int")


def _as_struct(plan: DataFrame) -> DataFrame:
    """The plan as one column, so that it can't clash with those of the documents."""
    return plan.select(F.struct(*plan.columns).alias("_mix_plan"))


def size_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, key) of each document; a null or blank text has size 0."""
    rows = docs.select("doc_id", "source", "text").withColumn("size", word_count(F.col("text")))
    return rows.select("doc_id", "source", "size", sampling_key(F.col("doc_id"), reading_quality(F.col("text")), seed).alias("key"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken, source).

    ``share`` is the size of the mix over that of all documents.  Null is a source of its
    own, ordered last.  Rows that repeat an id are taken or left together; an empty table
    gives an empty result.  Reruns agree.
    """
    sized = written(size_documents(docs, seed), "document-sizes")
    plan = F.col("_mix_plan")
    joined = sized.join(_as_struct(mixing_plan(sized, cycle, share, most_passes)), F.col("source").eqNullSafe(plan["source"]))
    taken = F.col("size") * times_taken(F.col("key"), plan)
    return joined.select("doc_id", "size", plan["source_size"].alias("source_size"), plan["target"].alias("target"), taken.cast("long").alias("taken"), "source")


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_passes: float = 2.0, seed: int = 7) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns of ``docs``."""
    plan = _as_struct(mixing_plan(written(size_documents(docs, seed), "document-sizes"), cycle, share, most_passes))
    times = times_taken(sampling_key(docs["doc_id"], reading_quality(docs["text"]), seed), F.col("_mix_plan"))
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col("_mix_plan.source")))
    copies = F.explode(F.array_repeat(F.lit(1), times)).alias("_mix_copy")
    return joined.select(*[docs[c] for c in docs.columns], copies).drop("_mix_copy")
