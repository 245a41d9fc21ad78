"""How the vocabulary of each source differs from the other sources of its language.

A group is one source within one language.  Every group's term counts form a segment tree:
leaves are counts in the order of the term ids, and a node stands for the counts below it.
Nodes are hash-consed: equal runs of counts, in whatever group or place, are one node, so the
long runs of rare terms that a group lacks take next to no room.  Two groups are compared by
walking both trees at once.  However often a pair of nodes turns up on the way, it is followed
and priced once and counted as many times.

The ids of a language are dealt out in blocks of bounded size, each the subtree of one task;
the prices of the blocks add up to that of the whole vocabulary.

All arithmetic is in whole numbers: probabilities are in billionths, rounded down.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.storage import written

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")  # letters and everything beyond ASCII
SCALE = 1_000_000_000
HELD_TERMS = 200_000  # counts a task holds before it hands them on
CELLS = 1 << 20  # counts in one block, over all groups of the language


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it was."""
    return text.encode("utf-8").lower().decode("utf-8")


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, texts): occurrences, and texts with the term, in each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, texts) in held.items():
                n = len(counts)
                columns = [[lang] * n, [source] * n, list(counts), list(counts.values()), [texts[t] for t in counts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "count", "texts"])
            held.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(TERM.findall(lower_ascii(text)))
                counts, texts = held[lang, source]
                counts.update(found)
                texts.update(found.keys())
                if sum(len(c) for c, _ in held.values()) > HELD_TERMS:
                    yield from handed_on()
        yield from handed_on()

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, texts long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("texts").alias("texts"))


def share(count: Column, words: Column, terms: Column) -> Column:
    """The smoothed probability of a term in billionths, from 1: exact however large the counts."""
    scaled = (count + 1).cast("decimal(18,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (words + terms).cast("decimal(18,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """One term's part in the chi-square distance of ``p`` from ``q``, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``share`` in numpy, three digits at a time so that nothing leaves 64 bits."""
    result, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        result = result * 1000 + digits
    return result + 1


def segment_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hash-consed trees over the rows of ``counts``, whose width is a power of two.

    Gives the distinct leaf values, the (left, right) children of each level's distinct
    nodes from the root down, and each row's root.
    """
    values, nodes = np.unique(counts, return_inverse=True)
    nodes, distinct, levels = nodes.reshape(counts.shape), len(values), []
    while nodes.shape[1] > 1:
        both = nodes[:, ::2] * distinct + nodes[:, 1::2]
        found, nodes = np.unique(both, return_inverse=True)
        nodes = nodes.reshape(both.shape)
        levels.append(np.divmod(found, distinct))
        distinct = len(found)
    return values, levels[::-1], nodes[:, 0]


def leaf_pairs(levels: list, root: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs of leaves that the tree at ``root`` has in the same place as each other tree.

    Gives (other, own leaf, its leaf, how many places), in the order of ``others``.
    """
    other, own, its, times = np.arange(len(others)), np.full(len(others), root), others, np.ones(len(others), np.int64)
    for left, right in levels:
        other, times = np.tile(other, 2), np.tile(times, 2)
        own, its = np.concatenate([left[own], right[own]]), np.concatenate([left[its], right[its]])
        n = int(max(own.max(), its.max())) + 1
        found, place = np.unique((other * n + own) * n + its, return_inverse=True)
        times = np.bincount(place, times).astype(np.int64)  # below 2**53, so exact
        other, own, its = found // (n * n), found // n % n, found % n
    return other, own, its, times


def compare_groups(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Distance of each row's group from each other one, summed over the terms of one block."""
    groups, terms = counts.shape
    width = 1 << max(0, terms - 1).bit_length()
    # A place without a term counts -1, so its smoothed count and its distance are 0.
    values, levels, roots = segment_trees(np.pad(counts, ((0, 0), (0, width - terms)), constant_values=-1))
    result = np.zeros((groups, groups), np.int64)
    for a in range(groups - 1):
        other, own, its, times = leaf_pairs(levels, roots[a], roots[a + 1 :])
        p = _shares(values[own], totals[a])
        q = _shares(values[its], totals[a + 1 :][other])
        squares, starts = (p - q) ** 2, np.searchsorted(other, np.arange(groups - 1 - a))
        result[a, a + 1 :] = np.add.reduceat(squares // q * times, starts)
        result[a + 1 :, a] = np.add.reduceat(squares // p * times, starts)
    return result


def group_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source is from each other source of its language.

    ``counts`` has (lang, source, term, count, lang_count) and ``groups`` (lang, source,
    words, terms) with every group's sum of counts and its language's number of terms.
    """
    languages = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count(F.lit(1)).alias("sources"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / CELLS)).cast("int").alias("blocks")
    languages = written(languages.select("lang", blocks), "term-blocks")
    terms = counts.select("lang", "term", "lang_count").distinct().join(languages, "lang")
    terms = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int"))
    # Frequent terms first: those that most groups lack stand together.
    by_count = Window.partitionBy("lang", "block").orderBy(F.desc("lang_count"), "term")
    terms = terms.select("lang", "term", "block", (F.row_number().over(by_count) - 1).alias("place"))
    cells = counts.join(terms, ["lang", "term"]).select("lang", "block", "source", F.lit(0).cast("long").alias("total"), "place", "count")
    every = groups.join(languages, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", (F.col("words") + F.col("terms")).alias("total"), F.lit(-1).alias("place"), F.lit(0).cast("long").alias("count")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        heads = rows[rows["place"] < 0].sort_values("source")
        names, rows = heads["source"].to_numpy(), rows[rows["place"] >= 0]
        counts = np.zeros((len(names), int(rows["place"].max()) + 1 if len(rows) else 0), np.int64)
        counts[pd.Index(names).get_indexer(rows["source"]), rows["place"]] = rows["count"]
        found = compare_groups(counts, np.maximum(1, heads["total"].to_numpy())) if counts.size else np.zeros((len(names),) * 2, np.int64)
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": found[a, b]})

    found = cells.union(every).groupBy("lang", "block").applyInPandas(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_texts: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs within its language.

    Part ``pair`` has every other source of the language with its distance; part ``term``
    the ``top_terms`` terms that the source uses more than its language does, by their share
    in the distance from it.  Only terms that ``least_texts`` texts of the language have
    count.  Null text, language and source are the same as empty ones.  Every row counts,
    repeated or not.  A source without a term has a distance all the same, a language with
    one source has no pair, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = written(term_counts(docs), "term-counts")
    kept = found.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("texts").alias("texts")).where(F.col("texts") >= least_texts)
    counts = written(found.join(kept.drop("texts"), ["lang", "term"]).drop("texts"), "kept-term-counts")

    by_group = counts.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    by_lang = counts.select("lang", "term", "lang_count").distinct().groupBy("lang").agg(F.sum("lang_count").alias("lang_words"), F.count(F.lit(1)).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(by_group, ["lang", "source"], "left").join(by_lang, "lang", "left")
    groups = written(groups.fillna(0, ["words", "lang_words", "terms"]), "source-sizes")

    p = share(F.col("count"), F.col("words"), F.col("terms"))
    q = share(F.col("lang_count"), F.col("lang_words"), F.col("terms"))
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = terms.where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(group_distances(counts, groups), "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))
