"""Phrases whose words occur together more often than they would by chance.

Texts are cut by prefix-free parsing: certain words, told by their checksum alone, start a new
chunk, and every chunk runs on over the first words of the next one.  Copied passages are thus
cut in the same places wherever they stand, and the whole corpus becomes a dictionary of
distinct chunks with their frequencies.  Phrases are counted inside the distinct chunks and
weighted by these.  A phrase belongs to the chunk in which it starts, so none is counted twice
in the overlap and none is cut apart.

A phrase is no more frequent than its parts, so longer ones are counted only where all their
parts reach the least frequency.  Tasks look that up in a bitmap of fixed size.  Phrases that
share a bit may pass for frequent and cost some counting, but none is missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capflow.llm.storage import written

PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]+")
HELD = 200_000  # entries a task holds before it hands them on
HELD_BYTES = 4_000_000  # text whose phrases a task counts at a time
CHUNK_STARTS = 16  # one word in so many starts a chunk
MOST_CHUNK = 64  # words after which a chunk ends anyhow
FLAG_BITS = 1 << 27
PAGE_BITS = 1 << 15  # bits in one of Spark's bitmaps


class _ChunkStarts(dict):
    """Whether a word starts a chunk, worked out once for each word."""

    def __missing__(self, word: bytes) -> bool:
        if len(self) > HELD:
            self.clear()
        self[word] = starts = crc32(word) % CHUNK_STARTS == 0
        return starts


def chunks(words: list[bytes], overlap: int, starts: dict[bytes, bool]) -> list[tuple[bytes, int]]:
    """(chunk, own words): the chunks of one piece, each with up to ``overlap`` words of the next."""
    found, begin = [], 0
    for i, word in enumerate(words):
        if i and (starts[word] or i - begin == MOST_CHUNK):
            found.append((b" ".join(words[begin : i + overlap]), i - begin))
            begin = i
    found.append((b" ".join(words[begin:]), len(words) - begin))
    return found


def chunk_dictionary(docs: DataFrame, most_words: int) -> DataFrame:
    """(lang, chunk, own, times): every distinct chunk of (lang, text) with its frequency."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, starts = Counter(), _ChunkStarts()

        def handed_on() -> pa.RecordBatch:
            lang, chunk, own = zip(*held) if held else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(chunk, pa.binary()).cast(pa.string()), pa.array(own, pa.int32()), pa.array(held.values(), pa.int64())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "own", "times"])

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                # Bytes change case and part at white space in ASCII only.
                for piece in PIECE_END.split(text.encode("utf-8").lower()):
                    if words := piece.split():
                        for chunk, own in chunks(words, most_words - 1, starts):
                            held[lang, chunk, own] += 1
                        if len(held) > HELD:
                            yield handed_on()
        yield handed_on()

    found = docs.select("lang", "text").mapInArrow(parse, "lang string, chunk string, own int, times long")
    return found.groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times"))


def flag_number(lang: Column, phrase: Column) -> Column:
    return F.xxhash64(F.concat_ws(" ", lang, phrase)).bitwiseAND(F.lit(FLAG_BITS - 1))


def frequent_flags(phrases: DataFrame) -> bytes:
    """A bit for each hash of a phrase in (lang, phrase): FLAG_BITS in all, however many there are."""
    number = flag_number(F.col("lang"), F.col("phrase")) + 1
    pages = phrases.groupBy(F.bitmap_bucket_number(number).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    flags = bytearray(FLAG_BITS // 8)
    for page, bits in pages.toLocalIterator():
        flags[(page - 1) * PAGE_BITS // 8 : page * PAGE_BITS // 8] = bits
    return bytes(flags)


def phrases_in(rows: pa.Table, least: int, most: int, parts: int, flags: bytes) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, words, count) of the phrases in some rows of the dictionary, see ``count_phrases``.

    Goes from phrases of one word to longer ones, each made of the shorter phrase that starts
    in the same place and the next word.  All places are dealt with at once.
    """
    lists, langs = pc.split_pattern(rows["chunk"].combine_chunks(), " "), rows["lang"].combine_chunks().dictionary_encode()
    own, times, lang = rows["own"].to_numpy(), rows["times"].to_numpy(), langs.indices.to_numpy()
    words = lists.flatten().dictionary_encode()
    ends = lists.offsets.to_numpy()[1:] - lists.offsets.to_numpy()[0]
    row = np.repeat(np.arange(len(own)), np.diff(ends, prepend=0))
    starts, word = np.concatenate([[0], ends[:-1]])[row], words.indices.to_numpy().astype(np.int64)
    at, phrase, count_words = np.arange(len(word)), lang[row].astype(np.int64), len(words.dictionary)
    texts, of = None, np.arange(len(langs.dictionary))  # each phrase's text, and the language it belongs to
    for size in range(1, most + 1):
        found, phrase = np.unique(phrase * count_words + word[at + size - 1], return_inverse=True)
        shorter, last = np.divmod(found, count_words)
        added = words.dictionary.take(pa.array(last))
        texts, of = added if texts is None else pc.binary_join_element_wise(texts.take(pa.array(shorter)), added, " "), of[shorter]
        names = langs.dictionary.take(pa.array(of))
        if size == parts:
            keys = pc.binary_join_element_wise(names, texts, " ").cast(pa.binary()).to_pylist()
            bits = np.fromiter((xxhash.xxh64_intdigest(key, 42) & FLAG_BITS - 1 for key in keys), np.int64, len(keys))
            frequent = (np.frombuffer(flags, np.uint8)[bits >> 3] >> (bits & 7) & 1).astype(bool)
            kept = frequent[phrase]
            at, phrase = at[kept], phrase[kept]
        if size >= least:
            counted = at - starts[at] < own[row[at]]
            counts = np.bincount(phrase[counted], times[row[at[counted]]], len(found)).astype(np.int64)  # below 2**53, so exact
            some = pa.array(np.flatnonzero(counts))
            yield pa.RecordBatch.from_arrays([names.take(some), texts.take(some), pa.array([size] * len(some), pa.int32()), pa.array(counts).take(some)], ["lang", "phrase", "words", "count"])
        # A longer phrase needs the next word in its chunk, and from the parts' length on that the next part is frequent too.
        longer = at + size < ends[row[at]]
        if parts and size >= parts:
            live = np.zeros(len(word) + 1, bool)
            live[at] = True
            longer &= live[at + 1]
        at, phrase = at[longer], phrase[longer]


def count_phrases(dictionary: DataFrame, least: int, most: int, parts: int = 0, flags: bytes = b"") -> DataFrame:
    """(lang, phrase, words, count) of the phrases of ``least`` to ``most`` words.

    With ``parts``, only of those whose every run of so many words has its bit in ``flags``.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(flags)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) > HELD_BYTES:
                yield from phrases_in(pa.Table.from_batches(held), least, most, parts, shared.value)
                held = []
        if held:
            yield from phrases_in(pa.Table.from_batches(held), least, most, parts, shared.value)

    found = dictionary.select("lang", "chunk", "own", "times").mapInArrow(count, "lang string, phrase string, words int, count long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(dictionary: DataFrame, least_count: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, count) of all phrases found ``least_count`` times, and (lang, n) words in all."""
    words = written(count_phrases(dictionary, 1, 1), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    enough = F.col("count") >= least_count
    levels = [words.where(enough)]
    if most_words > 1:
        levels.append(written(count_phrases(dictionary, 2, 2, 1, frequent_flags(levels[-1])).where(enough), "frequent-pairs"))
    if most_words > 2:
        levels.append(written(count_phrases(dictionary, 3, most_words, 2, frequent_flags(levels[-1])).where(enough), "frequent-phrases"))
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found, totals


def association(a: Column, left: Column, right: Column, n: Column) -> Column:
    """1000 times how much likelier the phrase is than its two parts by chance, rounded down; exact."""
    wide = lambda c: c.cast("decimal(17,0)")
    return F.call_function("div", wide(a) * wide(n) * F.lit(1000).cast("decimal(4,0)"), wide(left) * wide(right))


def mine_collocations(docs: DataFrame, least_count: int = 100, most_words: int = 5, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase has 2 to ``most_words`` words between two punctuation marks or line ends and
    occurs ``a`` times, at least ``least_count``.  It is cut in two where that gives the
    lowest score; the parts occur ``l`` and ``r`` times and the language has ``n`` words.  A
    phrase leaves if a longer one holds it and is ``covered_percent`` as frequent.  Null
    texts are empty, a null language is ``und``, repeated rows count each time, and an
    empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = written(chunk_dictionary(texts, most_words), "chunk-dictionary")
    found, totals = frequent_phrases(dictionary, least_count, most_words)
    candidates = found.where("words > 1")

    # Dropping the first or the last word covers all parts: a part of a part is as frequent at least.
    ends = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+$", ""))
    longer = candidates.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longest"))
    free = candidates.join(longer, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (F.col("longest") * 100 < F.col("count") * covered_percent))

    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"), F.array_join(F.slice(words, k + 1, F.col("words")), " ").alias("right")))
    cut = free.select("lang", "phrase", F.col("count").alias("a"), F.explode(cuts).alias("cut")).select("lang", "phrase", "a", "cut.*")
    counted = lambda part, name: found.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    cut = cut.join(counted("left", "l"), ["lang", "left"]).join(counted("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = association(F.col("a"), F.col("l"), F.col("r"), F.col("n"))
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    # The top of each of many parts first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    leading = best.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("place") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
