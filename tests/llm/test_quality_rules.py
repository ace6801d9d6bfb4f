"""Weak supervision against votes of known accuracy, and text measures against brute force."""

import random
import re
from collections import Counter

import numpy as np

from caresheet.llm import quality_rules

#: How often each of seven rules votes *bad* on good texts and on two kinds of bad text. The last rule knows nothing.
CHANCES = np.array([[0.02, 0.03, 0.01, 0.01, 0.02, 0.04, 0.3],
                    [0.9, 0.85, 0.7, 0.02, 0.03, 0.04, 0.3],
                    [0.02, 0.03, 0.01, 0.95, 0.8, 0.75, 0.3]])
SHARES = np.array([0.8, 0.12, 0.08])
WATCHES = np.array([[1, 1, 1, 0, 0, 0, 1], [0, 0, 0, 1, 1, 1, 0]], float)


def test_known_accuracies_are_recovered_and_an_unreliable_vote_is_outvoted():
    rng = np.random.default_rng(1)
    kinds = rng.choice(3, 200_000, p=SHARES)
    votes = np.where(rng.random((len(kinds), 7)) < CHANCES[kinds], quality_rules.BAD, quality_rules.GOOD)
    votes[rng.random(votes.shape) < 0.1] = quality_rules.ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    quality, found = quality_rules.estimate_posteriors(patterns, counts.astype(float), WATCHES)
    assert np.abs(found - CHANCES).max() < 0.03

    bad, good = patterns == quality_rules.BAD, patterns == quality_rules.GOOD
    true = SHARES * np.exp(bad @ np.log(CHANCES).T + good @ np.log(1 - CHANCES).T)
    error = np.abs(quality - true[:, 0] / true.sum(axis=1))
    assert (error * counts).sum() / counts.sum() < 0.005

    by_votes = {tuple(map(int, pattern)): q for pattern, q in zip(patterns, quality, strict=True)}
    assert by_votes[1, 1, 1, 1, 1, 1, -1] > 0.99 and by_votes[-1, 1, 1, 1, 1, 1, 1] > 0.5
    assert by_votes[-1, -1, 1, 1, 1, 1, 1] < 0.1 and by_votes[1, 1, 1, -1, -1, -1, 1] < 0.01


def invented(rng, count):
    return [rng.choice("abcdefgh") * rng.randrange(3, 8) + str(rng.randrange(100)) for _ in range(count)]


def test_one_rule_alone_does_not_reject_a_text(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join(" ".join(invented(rng, 12)) for _ in range(6))) for i in range(300)]
    rows += [(1000 + i, " | ".join(invented(rng, 60))) for i in range(40)]
    rows += [(2000 + i, " ".join([*invented(rng, 60), "$5"])) for i in range(5)]
    judged = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"] for row in judged if not row["kept"]} == set(range(1000, 1040))
    assert all(row["lines_without_symbols"] == quality_rules.BAD for row in judged if row["doc_id"] >= 2000)


def test_all_measures_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["a", "B", "ä!", "#x", "<b>", "|", "?", "Ünd", "\n", "\n", " \n", "\t"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(200)] + [None, "", "\n\n", "a a", "a"]

    def measures(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(lines),
                sum(bool(re.search(r"[#*$%&|<>]", line)) for line in lines), sum(a == b for a, b in zip(words, words[1:])),
                len(re.findall("[A-Z]", text)), len(re.findall("[A-Za-z]", text)), len(re.findall("[!?]", text)))

    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").coalesce(2)
    got = quality_rules.text_measures(docs).select("doc_id", "n_symbols", "n_dup_lines", "n_lines", "n_symbol_lines", "n_echoes",
                                                   "n_capitals", "n_letters", "n_marks")
    assert Counter(map(tuple, got.collect())) == Counter((i, *measures(text)) for i, text in enumerate(texts))
