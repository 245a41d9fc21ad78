"""Source divergence and collocations against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from capflow.llm import collocations, divergence

DOCS = "doc_id long, text string, lang string, source string, count string, term string"  # the last two clash


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture
def corpus(spark):
    rng = random.Random(5)
    pool = [f"{a}{b}" for a in ("Da", "ne", "İx", "ßo", "zu") for b in "abcdefgh"]
    rows = []
    for i in range(160):
        words = rng.choices(pool[: rng.choice((8, 20, 40))], k=rng.randint(0, 60))
        text = "".join(w + rng.choice((" ", " ", " ", "\t", ", ", ".\n", "  ")) for w in words)
        rows.append((i, text, rng.choice(("en", "en", "de", None)), rng.choice(("a", "b", "c", None)), "x", "y"))
    rows += [rows[0], rows[0], (500, None, "en", "only null", "x", "y"), (501, "", "fr", "a", "x", "y"), (502, "12 !!", "fr", "b", "x", "y"), (503, "alone", "it", "a", "x", "y")]
    rows += [(600 + i, "New York City is big. " * 40, "en", "a", "x", "y") for i in range(4)]
    return rows, spark.createDataFrame(rows, DOCS)


def brute_divergence(rows, least_texts, top):
    texts = defaultdict(list)
    for _, text, lang, source, *_ in rows:
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    result = set()
    for lang in {lang for lang, _ in texts}:
        seen = Counter(t for (of, _), held in texts.items() if of == lang for words in held for t in set(words))
        kept = [t for t, n in seen.items() if n >= least_texts]
        counts = {s: Counter(w for words in held for w in words) for (of, s), held in texts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = shares(sum(counts.values(), Counter()))
        for source, count in counts.items():
            p = shares(count)
            away = lambda q: {t: (p[t] - q[t]) ** 2 // q[t] for t in kept}
            pairs = {other: sum(away(shares(counts[other])).values()) for other in counts if other != source}
            terms = {t: v for t, v in away(whole).items() if count[t] and p[t] > whole[t]}
            for part, items in (("pair", pairs), ("term", terms)):
                order = sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))
                result |= {(lang, source, part, item, v, i + 1) for i, (item, v) in enumerate(order[: top if part == "term" else None])}
    return result


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_divergence_equals_brute_force(corpus, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)  # 40 deals the terms out to many blocks
    rows, docs = corpus
    found = [tuple(r) for r in divergence.source_divergence(docs, 3, 5).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_divergence(rows, 3, 5)


def test_equal_runs_of_counts_are_one_node():
    counts = np.array([[5, 1] + [0] * 62, [0] * 62 + [5, 1]])
    values, levels, roots = divergence.segment_trees(counts)
    assert list(values) == [0, 1, 5] and roots[0] != roots[1]
    assert sum(len(left) for left, _ in levels) <= 3 * 6  # one empty node and two others in each level at most
    _, own, its, times = divergence.leaf_pairs(levels, roots[0], roots[1:])
    assert {(values[a], values[b]): n for a, b, n in zip(own, its, times)} == {(5, 0): 1, (1, 0): 1, (0, 5): 1, (0, 1): 1, (0, 0): 60}


def test_shares_are_exact_beyond_64_bits(spark):
    counts, totals = [0, 7, 10**14, 9 * 10**14 - 1], [1, 9, 3 * 10**14, 9 * 10**14]
    exact = [1 + 10**9 * (c + 1) // t for c, t in zip(counts, totals)]
    assert divergence._shares(np.array(counts), np.array(totals)).tolist() == exact
    rows = spark.createDataFrame(list(zip(counts, totals)), "c long, t long")
    assert [r[0] for r in rows.select(divergence.share(F.col("c"), F.col("t"), F.lit(0))).collect()] == exact
    big = spark.createDataFrame([(10**12, 10**13, 3 * 10**13, 10**14)], "a long, l long, r long, n long")
    score = collocations.association(*[F.col(c) for c in "alrn"])
    assert big.select(score).first()[0] == 1000 * 10**12 * 10**14 // (3 * 10**26)


def brute_collocations(rows, least, most, covered, top):
    found = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, most + 1):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = lambda a, b: any(b[i : i + len(a)] == a for i in range(len(b) - len(a) + 1))
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * c >= covered * a and within(p, q) for q, c in candidates.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.mark.parametrize("covered, held", [(100, 200_000), (60, 3)])
def test_collocations_equal_brute_force(corpus, monkeypatch, covered, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "HELD_BYTES", 20 * held)
    rows, docs = corpus
    found = sorted(tuple(r) for r in collocations.mine_collocations(docs, 4, 5, covered, 30).collect())
    assert found == brute_collocations(rows, 4, 5, covered, 30)
    assert any(r[2] == "new york city is big" for r in found)


def test_chunks_share_their_overlap_once():
    words = [b"w%d" % i for i in range(500)] + [b"same"] * 300
    parts = list(collocations.chunks(words, 4, collocations._ChunkStarts()))
    starts = [chunk.split()[:own] for chunk, own in parts]
    assert [w for own in starts for w in own] == words and max(map(len, starts)) <= collocations.MOST_CHUNK
    grams = Counter(tuple(c[i : i + 5]) for c, own in ((c.split(), own) for c, own in parts) for i in range(own) if i + 5 <= len(c))
    assert grams == Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(none).count() == collocations.mine_collocations(none).count() == 0
