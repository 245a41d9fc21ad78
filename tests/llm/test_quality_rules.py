"""Weakly supervised quality rules: measures against brute force, accuracies against planted ones."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from capflow.llm import quality_rules

DOCS = "doc_id long, text string, votes string, n_words string"  # the last two clash


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b c d e", "a b c d e a b c d e", "same " * 30, "x\nx\n\n\nx ", "é😀 ## <|> \x0b ü" * 3, "今天的天气非常好"]
    texts += ["".join(rng.choice("abc") + rng.choice("  \n\t") for _ in range(rng.randint(5, 120))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(40_000)}" for _ in range(60_000)), "again and again " * 40_000]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate([*texts, texts[5]])], DOCS)
    found = quality_rules.judge_quality(rows.union(rows.where("doc_id = 4"))).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        expected = plain_measures([*texts, texts[5]][r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept) and 0 <= r.quality <= 1


def test_accuracies_are_found_without_labels():
    rng = random.Random(1)
    planted = [(0.9, 0.95), (0.7, 0.9), (0.8, 0.8), (0.6, 0.97), (0.85, 0.7)]
    truth = [int(rng.random() < 0.75) for _ in range(40_000)]
    votes = [tuple(None if rng.random() < 0.2 else good if rng.random() < right[good] else 1 - good for right in planted) for good in truth]
    model = quality_rules.fit_rule_model(sorted(Counter(votes).items(), key=str))
    assert model.good_share == pytest.approx(0.75, abs=0.03)
    assert [a for pair in model.accuracies for a in pair] == pytest.approx([a for pair in planted for a in pair], abs=0.05)
    by_model = sum((model.log_odds(v) > 0) == good for v, good in zip(votes, truth))
    all_must_pass = sum(all(x != 0 for x in v) == good for v, good in zip(votes, truth))
    assert by_model > 0.88 * len(truth) > all_must_pass


def test_good_texts_stay_and_junk_goes(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.choice((2, 3, 3, 5, 7))))
    good = lambda: ".\n".join(" ".join(word() for _ in range(12)) for _ in range(6)) + "."
    junk = lambda: " ".join("".join(rng.choices("etaoin", k=9)) + "%%%" for _ in range(70))
    rows = [(i, good() if i % 5 else junk(), "x", "y") for i in range(300)]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 300, 5))


def test_empty_table(spark):
    assert quality_rules.judge_quality(spark.createDataFrame([], DOCS)).count() == 0
