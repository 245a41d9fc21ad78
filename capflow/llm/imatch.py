"""I-Match document fingerprints with several randomised lexicons.

Very common words say little about a document and very rare ones are often slips, so only
terms within a band of inverse document frequency count.  Each of several levels deals that
lexicon out into random subsets, and a document's terms in one subset are hashed together.
The coarse levels hold every term, so short documents are told apart and no edit to the
lexicon's terms goes unseen; the fine ones are for long documents, whose many terms would
make every coarse subset feel an edit.  An edit changes only the hashes of the subsets that
hold a changed term; the share of hashes that two documents agree on is their likeness.

A subset's hash is made from the sum of its terms' hashes, which needs no list of terms.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import WORD, written

# Each level deals the lexicon out into so many parts and hashes so many of them.
LEVELS = ((4, 4), (8, 8), (64, 20), (256, 24))
CODES = sum(hashed for _, hashed in LEVELS)
EVERYWHERE = 0  # a term that every text has, so that none is lost on the way


def _terms(text: Column) -> Column:
    """Hashes of the distinct words, ignoring case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _in_subsets(term: Column) -> list[Column]:
    """Whether the term belongs to each subset, told by bits that no other level looks at."""
    found, shift = [], 0
    for parts, hashed in LEVELS:
        part = F.shiftrightunsigned(term, shift).bitwiseAND(F.lit(parts - 1))
        found += [part == i for i in range(hashed)]
        shift += parts.bit_length() - 1
    return found


def build_lexicon(docs: DataFrame, least_share: float = 0.002, most_share: float = 0.3) -> DataFrame:
    """(term): the terms that between ``least_share`` and ``most_share`` of all texts have.

    However many documents there are, the lexicon has at most as many terms as an average
    document has distinct words, over ``least_share``.
    """
    count = docs.count()
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    band = terms.where(F.col("texts").between(least_share * count, most_share * count)).select("term")
    everywhere = docs.sparkSession.range(1).select(F.lit(EVERYWHERE).cast("long").alias("term"))
    return written(band.union(everywhere), "lexicon")


def fingerprints(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, codes) for rows of (id, text): one hash per lexicon subset, null where it has no term.

    ``id`` may be of any type that can be grouped.  A last code, of the text itself, tells
    apart texts without any term of the lexicon.  Null counts as empty; rows that repeat an
    id and its text give one row; an empty table gives an empty result.
    """
    own = F.hash(F.coalesce("text", F.lit(""))).alias("own")
    terms = texts.select("id", own, F.explode(F.concat(_terms(F.col("text")), F.array(F.lit(EVERYWHERE).cast("long")))).alias("term"))
    # The lexicon's size is bounded, see build_lexicon.
    found = terms.join(F.broadcast(lexicon), "term").select("id", "own", "term", F.when(F.col("term") != EVERYWHERE, F.hash("term").cast("long")).alias("hash"))
    sums = [F.sum(F.when(held, F.col("hash"))).alias(f"sum_{i}") for i, held in enumerate(_in_subsets(F.col("term")))]
    summed = found.groupBy("id", "own").agg(F.count_if(F.col("term") == EVERYWHERE).alias("rows"), *sums)
    # Repeated rows add each term as often as there are rows.
    codes = [F.when(F.col(f"sum_{i}").isNotNull(), F.hash(F.call_function("div", F.col(f"sum_{i}"), F.col("rows")))) for i in range(CODES)]
    return summed.select("id", F.array(*codes, F.col("own")).alias("codes"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal codes among the subsets that either text has terms in, 0 to 1."""
    of_subsets = lambda codes: F.slice(codes, 1, CODES)
    equal = F.size(F.filter(F.zip_with(of_subsets(a), of_subsets(b), lambda x, y: x == y), lambda same: same))
    used = F.size(F.filter(F.zip_with(of_subsets(a), of_subsets(b), lambda x, y: F.coalesce(x, y)), lambda code: code.isNotNull()))
    return F.when(used > 0, equal / used).otherwise((F.element_at(a, -1) == F.element_at(b, -1)).cast("double"))


def as_text(codes: Column) -> Column:
    """The codes in hexadecimal, joined by points; a subset without terms leaves its place empty."""
    return F.array_join(F.transform(codes, lambda c: F.coalesce(F.lower(F.hex(c.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), F.lit(""))), ".")
