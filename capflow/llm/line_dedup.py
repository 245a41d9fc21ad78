"""Repeated lines, up to one edited word, across all documents.

Two lines match when they are equal or when one word inserted, deleted or replaced turns
one into the other.  Such lines share a variant: the words before a place and the words after
it, with one word or none between them.  Different lines with an equal variant always match,
so the earliest line with that variant is a match by itself, and each line needs only that one
partner however often a line repeats.

Most lines resemble no other.  One edit leaves either the first or the last half of a line
as it was, so only lines that share a half with a different line have variants made.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import written


def _words(line: Column) -> Column:
    """Runs of characters other than ASCII white space; a split at one plain blank needs no regular expression."""
    for space in "\t\n\v\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _half(n: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(n / 2).cast("int"))


def _half_keys(words: Column) -> Column:
    """Hashes of the first and of the last half of the words, rounded down, each with its side.

    They are made for the line's length and for one word less, and hold that length, so
    that only lines whose lengths differ by one word at most can share them.
    """

    def end(side: int, n: Column, part: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(side), n, part).alias("half"), F.lit(side).alias("side"))

    def ends(n: Column) -> Column:
        return F.array(end(0, n, F.slice(words, F.lit(1), _half(n))), end(1, n, F.slice(words, -_half(n), _half(n))))

    return F.concat(ends(F.size(words)), ends(F.size(words) - 1))


def _running_xor(values: Column) -> Column:
    """The exclusive or of the values up to each place, doubling the reach in each pass."""
    n = F.size(values)
    reaches = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(n.cast("double"))).cast("int")), lambda k: F.pow(F.lit(2.0), k).cast("int"))

    def widen(held: Column, reach: Column) -> Column:
        earlier = F.slice(F.concat(F.array_repeat(F.lit(0).cast("long"), reach), held), F.lit(1), F.size(held))
        return F.zip_with(held, earlier, lambda a, b: a.bitwiseXOR(b))

    return F.aggregate(reaches, values, widen)


def _variants(words: Column, first_side: Column, last_side: Column) -> Column:
    """Hashes of the line without each word, and of the line parted before each word and at its end.

    The sides, 0 or 1, are those of the halves that the line shares with others.  If they
    share the first half alone, the edit is behind it, so places within it are left out;
    the same holds for the last half.

    Words before the place are hashed with their position from the start, words after it
    with their position from the end, so a hash stands for both parts in their order.
    """
    n = F.size(words)
    from_start = F.transform(words, lambda w, i: F.xxhash64(w, i + 1))
    from_end = F.transform(words, lambda w, i: F.xxhash64(w, i - n))
    xor = lambda a, b: a.bitwiseXOR(b)

    def of_line(h: Column) -> Column:
        all_from_end = F.aggregate(h["ends"], F.lit(0).cast("long"), xor)
        # Each place turns one more word from its position from the end to that from the start.
        parted = F.transform(F.concat(F.array(F.lit(0).cast("long")), _running_xor(F.zip_with(h["starts"], h["ends"], xor))), lambda x: xor(x, all_from_end))
        without = F.zip_with(F.slice(parted, F.lit(1), n), h["ends"], xor)
        start = F.when(last_side == 0, _half(n - 1)).otherwise(0)
        places = F.when(first_side == 1, n - _half(n - 1)).otherwise(n) - start + 1
        return F.concat(F.slice(parted, start + 1, places), F.slice(without, start + 1, places))

    return F.flatten(F.transform(F.array(F.struct(from_start.alias("starts"), from_end.alias("ends"))), of_line))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether one word inserted, deleted or replaced turns one array of words into the other, or none.

    The words that agree from the start and those that agree from the end must leave out
    one word at most of the longer line.
    """

    def agreeing(x: Column, y: Column) -> Column:
        return F.coalesce(F.nullif(F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False), F.lit(0)) - 1, F.greatest(F.size(x), F.size(y)))

    return agreeing(a, b) + agreeing(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame, least_words: int = 5, least_letters: int = 10) -> DataFrame:
    """(id, lines): the places, from 0, of the lines in each document that an earlier line matches.

    Earlier means a smaller doc_id, then an earlier place in the text.  Lines of fewer than
    ``least_words`` words (2 at least) match equal lines only, and only if they have
    ``least_letters`` characters besides white space; scripts without spaces write whole
    sentences as one word.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").alias("text"))
    # The words come out of the generator, so that the filter and the hashes don't split them again.
    lines = texts.select("id", F.posexplode(F.transform(F.split("text", "\n"), _words)).alias("place", "words"))
    enough_words = F.size("words") >= max(2, least_words)
    lines = written(
        lines.where(enough_words | (F.length(F.array_join("words", "")) >= max(1, least_letters))).select(
            F.struct("id", "place").alias("at"), F.xxhash64("words").alias("line"), F.when(enough_words, _half_keys(F.col("words"))).alias("halves")
        ),
        "lines",
    )
    distinct = written(lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-lines")
    halves = lines.select("line", F.explode("halves").alias("end")).select("line", "end.*")
    # What is shared is written first: Spark then knows its size, and moves the many halves only if it is large.
    shared = written(halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("half"), "shared-halves")
    alike = halves.join(shared, "half", "left_semi").groupBy("line").agg(F.min("side").alias("first_side"), F.max("side").alias("last_side"))
    alike = written(alike, "lines-sharing-halves").join(distinct.select("line", "first"), "line")

    wanted = alike.groupBy(F.col("first.id").alias("of")).agg(F.collect_list(F.struct("first.place", "line", "first_side", "last_side")).alias("wanted"))
    # Each text is split once and gives its wanted lines, so that no line carries the whole text along.
    pick = lambda lines: F.transform("wanted", lambda w: F.struct(w.alias("of"), lines[w["place"]].alias("text")))
    found = F.explode(F.transform(F.array(F.split("text", "\n")), pick)[0]).alias("found")
    # Texts meet their lines by a shuffle at every size, so that plans and disk use grow evenly.
    whole = texts.join(written(wanted, "wanted-lines").hint("merge"), F.col("id") == F.col("of")).select("id", found)
    alike = written(
        whole.select("found.of.*", "id", _words(F.col("found.text")).alias("words"))
        .dropDuplicates(["line"])
        .select("line", F.struct("id", "place").alias("at"), "first_side", "last_side", "words"),
        "similar-lines",
    )
    made = F.explode(_variants(F.col("words"), F.col("first_side"), F.col("last_side"))).alias("key")
    variants = written(alike.select("line", "first_side", "last_side", "words").repartition("line").select("line", made), "variants")
    # Few variants are shared; only those look for their earliest line.
    shared = written(variants.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low <> high").select("key"), "shared-variants")
    held = written(variants.join(shared, "key", "left_semi").join(alike.select("line", "at"), "line"), "held-variants")
    earliest = held.groupBy("key").agg(F.min(F.struct("at", "line")).alias("earliest")).select("key", F.col("earliest.line").alias("partner"))
    pairs = held.join(earliest, "key").where("line <> partner").select("line", "partner").distinct()
    # Equal variants are told by their hashes, so the words themselves have the last say.
    other = alike.select(F.col("line").alias("partner"), F.col("words").alias("partner_words"))
    near = pairs.join(alike.select("line", "words"), "line").join(other, "partner").where(_one_edit_apart(F.col("words"), F.col("partner_words"))).select("line").distinct()

    first = distinct.join(near.withColumn("near", F.lit(True)), "line", "left").where("copies > 1 or near")
    return (
        lines.select("line", "at")
        .join(first.select("line", "first", "near"), "line")
        .where("near or at <> first")
        .groupBy(F.col("at.id").alias("id"))
        .agg(F.collect_set("at.place").alias("lines"))
    )


def deduplicate_lines(docs: DataFrame, least_words: int = 5, least_letters: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``removed_lines`` (their number).

    Of matching lines the earliest stays.  Null and empty texts stay as they are, and so do
    lines too short to count, see ``repeated_lines``; a text made of repeated lines alone becomes empty.  Rows that repeat an id count as one
    document.  A ``removed_lines`` column of ``docs`` is replaced.  An empty table gives an
    empty result.
    """
    repeated = written(repeated_lines(docs, least_words, least_letters).select(F.struct(F.col("id"), F.col("lines")).alias("_repeated")), "repeated-lines")
    gone = F.col("_repeated.lines")

    def without(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(places, lambda i: lines[i]), "\n")

    left = F.transform(F.array(F.split(docs["text"], "\n")), without)[0]
    text = F.when(gone.isNull(), docs["text"]).otherwise(left).alias("text")
    return docs.join(repeated.hint("merge"), docs["doc_id"] == F.col("_repeated.id"), "left").select(
        *[text if c == "text" else docs[c] for c in docs.columns if c != "removed_lines"], F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines")
    )
