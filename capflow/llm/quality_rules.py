"""Quality rules combined by weak supervision.

Each rule votes for or against a text, or abstains where it has nothing to say.  None of them
is right all the time, and without labels nobody knows how often each is.  Expectation
maximisation finds out from how the rules agree: it alternates between judging every pattern
of votes by the rules' accuracies, and judging the rules by these verdicts.  A text stays if
its probability of good quality is high enough, even if a few rules object.

Everything is built from Spark SQL functions.  The rules have three answers each, so there are
few patterns of votes; only the number of texts of each pattern reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capflow.llm.storage import WORD, written

WINDOW = 5  # words
SYMBOL = r"[#*$%&|<>]"


def window_hashes(hashes: Column) -> Column:
    """A hash for each window of WINDOW words, from the hashes of the words."""
    following = lambda at: [F.get(hashes, at + i) for i in range(1, WINDOW)]
    starts = F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(hashes) - WINDOW + 1))
    return F.transform(starts, lambda hash, at: F.xxhash64(hash, *following(at)))


def repeated_window_words(windows: Column) -> Column:
    """How many words lie in a window whose hash, of 64 bits, stands elsewhere in the array too.

    Sorting brings equal ones together, so the time hardly grows faster than the text.
    """

    def repeated(ordered: Column) -> Column:
        same = lambda place, hash: F.coalesce(F.get(ordered, place)["hash"] == hash, F.lit(False))
        found = F.filter(ordered, lambda w, i: same(i - 1, w["hash"]) | same(i + 1, w["hash"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        add = lambda held, at: F.struct((held["n"] + at + WINDOW - F.greatest(at, held["end"])).alias("n"), (at + WINDOW).alias("end"))
        return F.aggregate(F.array_sort(F.transform(found, lambda w: w["at"])), start, add, lambda held: held["n"])

    ordered = F.sort_array(F.transform(windows, lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    # The array of one array has the sorting done once, not for each look at a neighbour.
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.transform(F.array(ordered), repeated)[0])


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, measures): what the rules look at, in whole numbers; a null text has no words."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines")
    # One step each, so that none is worked out again for every use.
    texts = texts.select("*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines)
    texts = texts.select("*", F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    texts = texts.select("*", window_hashes(F.col("hashes")).alias("windows"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count(SYMBOL),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_window_words(F.col("windows")),
        "n_marks": count(r"\p{P}"),
        "n_capitals": count(r"\p{Lu}"),
        "n_short": count(r"[\x20\x09-\x0D]\p{L}{1,3}(?![^\x20\x09-\x0D.,;:])"),
    }
    return texts.select("doc_id", *[value.cast("long").alias(name) for name, value in measures.items()])


def _vote(good: str, bad: str) -> Column:
    """1 where ``good`` holds, 0 where ``bad`` does, else null."""
    return F.when(F.expr(good), 1).when(F.expr(bad), 0)


def default_rules() -> dict[str, Column]:
    """Votes on the measures of a text: 1 for good quality, 0 for bad, null to abstain.

    Scripts that put no spaces between words have very long ones; rules on the words of a
    text abstain there.
    """
    spaced = "n_words >= 20 and word_chars < 16 * n_words"
    return {
        "symbols": _vote("n_words >= 20 and 100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
        "repeated_lines": _vote("n_lines >= 3 and n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
        "repeated_windows": _vote("n_words >= 50 and 100 * n_repeat_words <= n_words", "10 * n_repeat_words > n_words"),
        "word_length": _vote(f"{spaced} and word_chars between 3 * n_words and 10 * n_words", "n_words >= 20 and word_chars < 2 * n_words"),
        "short_words": _vote(f"{spaced} and 5 * n_short >= n_words", f"{spaced} and 10 * n_short <= n_words"),
        "marks": _vote(f"{spaced} and 100 * n_marks between n_words and 40 * n_words", f"{spaced} and 10 * n_marks > 8 * n_words"),
        "capitals": _vote("n_words >= 20 and 100 * n_capitals <= 10 * word_chars", "100 * n_capitals > 30 * word_chars"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and each rule's accuracy on (bad, good) texts when it votes."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    def weight(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of good quality."""
        bad, good = self.accuracies[rule]
        return math.log(good / (1 - bad)) if vote else math.log((1 - good) / bad)

    def log_odds(self, votes: Sequence[int | None]) -> float:
        return math.log(self.good_share / (1 - self.good_share)) + sum(self.weight(j, v) for j, v in enumerate(votes) if v is not None)


def fit_rule_model(patterns: Sequence[tuple[Sequence[int | None], int]], rounds: int = 100) -> RuleModel:
    """Expectation maximisation over (votes, number of texts).

    Starts from the share of votes in favour.  A rule is taken to be right more often than
    not, and one text of each kind on either side keeps accuracies away from 0 and 1.
    """
    rules = len(patterns[0][0]) if patterns else 0
    cast = [[v for v in votes if v is not None] for votes, _ in patterns]
    belief = [(sum(votes) + 1) / (len(votes) + 2) for votes in cast]
    model = RuleModel(0.5, ((0.7, 0.7),) * rules)
    for _ in range(rounds if patterns else 0):
        texts = sum(n for _, n in patterns)
        good_share = (1 + sum(b * n for b, (_, n) in zip(belief, patterns))) / (2 + texts)
        accuracies = []
        for j in range(rules):
            right, seen = [1.0, 1.0], [2.0, 2.0]
            for b, (votes, n) in zip(belief, patterns):
                if votes[j] is not None:
                    for kind, held in ((0, (1 - b) * n), (1, b * n)):
                        seen[kind] += held
                        right[kind] += held * (votes[j] == kind)
            accuracies.append(tuple(max(0.51, r / s) for r, s in zip(right, seen)))
        before, model = model, RuleModel(good_share, tuple(accuracies))
        belief = [1 / (1 + math.exp(-max(-500, min(500, model.log_odds(votes))))) for votes, _ in patterns]
        if max(abs(a - b) for x, y in zip(before.accuracies, model.accuracies) for a, b in zip(x, y)) < 1e-6:
            break
    return model


def quality_probability(model: RuleModel, votes: Column) -> Column:
    """The probability of good quality from an array of votes."""
    log_odds = F.lit(model.log_odds([]))
    for j in range(len(model.accuracies)):
        log_odds += F.when(votes[j] == 1, model.weight(j, 1)).when(votes[j] == 0, model.weight(j, 0)).otherwise(0.0)
    return 1 / (1 + F.exp(-log_odds))


def judge_quality(docs: DataFrame, rules: dict[str, Column] | None = None, least_probability: float = 0.5) -> DataFrame:
    """(doc_id, measures, base_failed, votes, quality, kept) for every row.

    Texts under ten words, and those with over a fifth of their words in repeated windows,
    fail whatever the rules say.  Null counts as an empty text and fails; repeated rows are
    judged alike and each count; an empty table gives an empty result.
    """
    votes = F.array(*[vote.cast("int") for vote in (rules or default_rules()).values()])
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    judged = written(measured(docs).select("*", base_failed.alias("base_failed"), votes.alias("votes")), "rule-votes")
    model = fit_rule_model(sorted(((r["votes"], r["n"]) for r in judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()), key=str))
    quality = quality_probability(model, F.col("votes"))
    return judged.select("*", quality.alias("quality"), (~F.col("base_failed") & (quality >= least_probability)).alias("kept"))
