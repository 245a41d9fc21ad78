"""Near duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint's 64 bits are cut into four segments.  The binary Golay code is perfect:
every 23-bit word lies within 3 bits of exactly one codeword, so decoding gives each segment
a 12-bit index, and decoding the segment with each bit flipped gives the few indices nearby
(six at most).  If two segments differ in at most one bit, the index of either is among the
nearby ones of the other.

Two fingerprints that differ in at most three bits have at most one segment that differs in
more than one.  Of the other three, one is equal and the other two differ in at most one bit
each.  A lookup therefore names the equal segment and the two others: one side looks up
(nearby indices of the first, index of the second) and the other side (index of the first,
nearby indices of the second), each with the index of the equal one.  Three indices have to
agree before a pair is compared, and no pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capflow.llm.components import connected_components
from capflow.llm.storage import written

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
SEGMENT_BITS = 16
# (equal, first, second) segment of each lookup.  Whichever segment is left out, and whichever
# of the others differs, one of the two lookups without the former has the latter as first or second.
LOOKUPS = tuple(
    (equal, *(s for s in range(4) if s not in (left_out, equal))) for left_out in range(4) for equal in ((left_out + 1) % 4, (left_out + 2) % 4)
)
GENERATOR = 0b101011100011  # of the (23, 12) Golay code
MOST_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()  # bytes split at ASCII white space only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        part = words[start : min(last, start + (1 << 16)) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _error_table() -> np.ndarray:
    """The pattern of at most three wrong bits for each of the 2,048 remainders."""
    single = [0, *(1 << i for i in range(23))]
    patterns = np.unique([a | b | c for a in single for b in single for c in single])
    table = np.zeros(2048, np.int64)
    table[_syndromes(patterns)] = patterns
    return table


ERRORS = _error_table()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 message bits of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[_syndromes(words)]) >> 11


def lookup_keys(fingerprints: np.ndarray) -> Iterator[tuple[int, int, bool, int]]:
    """(row, key, whether it belongs to the asking side) for each fingerprint's lookups."""
    own, near = [], []
    for first in range(0, 64, SEGMENT_BITS):
        segment = (fingerprints >> np.uint64(first) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)
        own.append(codeword_index(segment))
        flipped = segment[:, None] ^ np.array([0, *(1 << i for i in range(SEGMENT_BITS))])
        around = np.sort(codeword_index(flipped), axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        near.append(around)
    for lookup, (equal, i, j) in enumerate(LOOKUPS):
        for asks, indices, other in ((True, near[i], own[j]), (False, near[j], own[i])):
            row, place = np.nonzero(indices >= 0)
            found = indices[row, place]
            key = (found << 12 | other[row]) if asks else (other[row] << 12 | found)
            yield row, lookup << 36 | own[equal][row] << 24 | key, np.full(len(row), asks)


def _fingerprints(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": values.view(np.int64)})


def _lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values, nodes = batch["fp"].to_numpy(np.int64), batch["node"].to_numpy(np.int64)
        for row, key, asks in lookup_keys(values.view(np.uint64)):
            yield pd.DataFrame({"node": nodes[row], "fp": values[row], "key": key, "asks": asks})


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_distance: int = MOST_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in ``most_distance`` bits or fewer (3 at most) are
    linked; ``component_id`` is the smallest doc_id reachable over links.  Null, empty and
    blank texts have fingerprint zero and are linked like any other.  Equal fingerprints
    count once in the search, so copies never multiply the work.  Rows that repeat an id
    are all returned; an empty table gives an empty result.
    """
    if not 0 <= most_distance <= MOST_DISTANCE:
        raise ValueError(f"the lookup keys cover distances from 0 to {MOST_DISTANCE}")
    prints = written(
        docs.select("doc_id", "text").mapInPandas(lambda rows: _fingerprints(rows, shingle_words), "doc_id long, fp long"), "fingerprints"
    )
    classes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-classes")
    keys = written(classes.mapInPandas(_lookups, "node long, fp long, key long, asks boolean"), "fingerprint-keys")
    asking = keys.where("asks").select("key", F.col("node").alias("a"), F.col("fp").alias("a_fp"))
    asked = keys.where("not asks").select("key", F.col("node").alias("b"), F.col("fp").alias("b_fp"))
    close = F.bit_count(F.col("a_fp").bitwiseXOR(F.col("b_fp"))) <= most_distance
    links = asking.join(asked, "key").where((F.col("a") < F.col("b")) & close).select("a", "b")
    components = connected_components(links)
    named = classes.join(components, "node", "left").select(F.col("fp").alias("of"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(written(named, "fingerprint-components"), F.col("fp") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
