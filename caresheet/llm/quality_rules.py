"""Text quality by weak supervision: rules vote, and their accuracies are estimated without labels.

A chain of filters that every text must pass loses good texts to each filter's
mistakes. Here each rule votes *good*, *bad* or abstains. Expectation-maximisation
over the counts of all vote combinations estimates how often each rule votes which
way on good texts and on each kind of bad text, and a text is kept if it is probably
good given all of its votes. Every kind of bad text has two or more rules that look out
for it, so a rule that cries wolf on its own is outvoted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import landed, table
from caresheet.llm.words import LINE_FEED, runs, shingles, slices, sums_by_text

GOOD, BAD, ABSTAIN = 1, -1, 0
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_symbol_lines", "n_echoes", "n_capitals", "n_letters", "n_marks")

#: Kinds of bad text, and the rules that look out for each.
KINDS = {
    "symbols": ("few_symbols", "lines_without_symbols"),
    "shouting": ("few_capitals", "few_marks"),
    "repetition": ("no_repetition", "lines_differ", "no_echoes"),
    "fragments": ("usual_words", "long_enough"),
}


def _bytes_in(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOL = _bytes_in(SYMBOLS)
_CAPITAL = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _CAPITAL | _bytes_in("abcdefghijklmnopqrstuvwxyz")
_MARK = _bytes_in("!?")
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_WHITE = _bytes_in(" \t\n\v\f\r")


def _earlier_equal(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, code) pairs: which repeat an earlier one, and which occur more than once."""
    order = np.lexsort((codes, text))
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    later, repeated = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    later[order[1:]] = same
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return later, repeated


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of every text of an Arrow column; NULL counts as empty."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, np.int64)] for name in MEASURES}
    for part in slices(column):
        words, lines = runs(part), runs(part, LINE_FEED)
        codes, at = shingles(words, WINDOW_WORDS)
        _, repeated = _earlier_equal(codes, words.text_of()[at])
        cover = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(cover, at[repeated], 1)
        np.add.at(cover, at[repeated] + WINDOW_WORDS, -1)
        has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        repeats = np.zeros(len(lines.codes), bool)
        repeats[has_word], _ = _earlier_equal(lines.codes[has_word], lines.text_of()[has_word])
        symbols = np.append(0, np.cumsum(_SYMBOL[part.data]))
        echoes = np.zeros(len(words.codes), bool)
        echoes[1:] = words.codes[1:] == words.codes[:-1]
        echoes[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
        by_byte = {"word_chars": _STARTS_CHARACTER & ~_WHITE, "n_symbols": _SYMBOL, "n_capitals": _CAPITAL,
                   "n_letters": _LETTER, "n_marks": _MARK}
        found["n_words"].append(np.diff(words.bounds))
        found["n_lines"].append(sums_by_text(has_word, lines.bounds))
        found["n_symbol_lines"].append(sums_by_text(symbols[lines.ends] > symbols[lines.starts], lines.bounds))
        found["n_echoes"].append(sums_by_text(echoes, words.bounds))
        found["n_dup_lines"].append(sums_by_text(repeats, lines.bounds))
        found["n_repeat_words"].append(sums_by_text(np.cumsum(cover)[:-1] > 0, words.bounds))
        for name, counted in by_byte.items():
            found[name].append(sums_by_text(counted[part.data], part.offsets))
    return {name: np.concatenate(parts).astype(np.int64) for name, parts in found.items()}


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every whole text."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = measure_texts(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.values())],
                                             ["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        measured, f"doc_id {kind}, " + ", ".join(f"{name} long" for name in MEASURES))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(F.col("n_words") == 0, ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes() -> dict[str, Column]:
    """One vote per rule; a rule abstains between its two bounds, and on texts without words."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    letters = F.greatest(F.col("n_letters"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    shares = {  # rule: (measured share, good up to, bad from)
        "few_symbols": (F.col("n_symbols") / words, 0.02, 0.1),
        "lines_without_symbols": (F.col("n_symbol_lines") / lines, 0.1, 0.3),
        "few_capitals": (F.col("n_capitals") / letters, 0.15, 0.3),
        "few_marks": (F.col("n_marks") / words, 0.05, 0.3),
        "lines_differ": (F.col("n_dup_lines") / lines, 0.05, 0.6),
        "no_repetition": (F.col("n_repeat_words") / words, 0.05, 0.2),
        "no_echoes": (F.col("n_echoes") / words, 0.02, 0.1),
    }
    out = {name: _vote(share, share <= good, share >= bad) for name, (share, good, bad) in shares.items()}
    length = F.col("word_chars") / words
    out["usual_words"] = _vote(length, length.between(3, 9), ~length.between(2, 14))
    out["long_enough"] = _vote(words, words >= 50, words < 10)
    return out


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, watches: np.ndarray,
                        rounds: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a text is good for each combination of votes, and how often each rule votes *bad*.

    ``patterns`` has one row per combination and one column per rule, ``counts``
    the number of texts with it. ``watches`` has one row per kind of bad text, with 1
    for the rules that look out for it. The second result has a row for good texts and
    one per kind: the share of *bad* among each rule's votes there. Votes count as
    independent given the kind, and an abstention says nothing. At first, a text is of
    a kind if two of that kind's rules vote *bad*, and otherwise good.
    With three rules to a kind, the votes alone settle the accuracies; with two, this
    first guess settles how a lone *bad* vote counts.
    """
    good, bad = (patterns == GOOD).astype(float), (patterns == BAD).astype(float)
    alarmed = bad @ watches.T >= 2
    chance = np.column_stack([~alarmed.any(axis=1), alarmed]).astype(float)
    chance /= chance.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        texts = chance * counts[:, None]
        votes_bad, votes_good = texts.T @ bad, texts.T @ good
        votes_bad = (votes_bad + 0.5) / (votes_bad + votes_good + 1)
        prior = (texts.sum(axis=0) + 1) / (counts.sum() + len(watches) + 1)
        likelihood = np.log(prior) + bad @ np.log(votes_bad).T + good @ np.log1p(-votes_bad).T
        updated = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        updated /= updated.sum(axis=1, keepdims=True)
        change, chance = np.abs(updated - chance).max(initial=0), updated
        if change < 1e-9:
            break
    return chance[:, 0], votes_bad


def score_documents(docs: DataFrame) -> DataFrame:
    """Measures, votes and the probability of being good (``quality``) for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text has no words, so every rule abstains on it and it gets the
    probability of a text without evidence; an empty table gives an empty result.
    Repeated rows are scored once each.
    """
    rules = votes()
    measured = landed(text_measures(docs), "text-measures").withColumns(rules)
    names = list(rules)
    # At most 3 ** len(rules) combinations exist, however many texts there are.
    seen = measured.groupBy(*names).agg(F.count("*").alias("texts")).collect()
    patterns = np.array([[row[name] for name in names] for row in seen], np.int64).reshape(len(seen), len(names))
    watches = np.array([[name in kind for name in names] for kind in KINDS.values()], float)
    posterior, _ = estimate_posteriors(patterns, np.array([row["texts"] for row in seen], float), watches)
    found = docs.sparkSession.createDataFrame(
        [(*map(int, pattern), float(p)) for pattern, p in zip(patterns, posterior, strict=True)],
        ", ".join(f"{name} int" for name in names) + ", quality double")
    return measured.join(F.broadcast(found), names, "left")


def keep_good_documents(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """``score_documents`` with ``base_failed`` and ``kept``.

    A text fails the base test with fewer than 10 words, or if more than a fifth of
    its words lie in five-word windows that the text repeats. Others are kept if
    they are good with a probability of ``least_quality`` or more.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (score_documents(docs).withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality)))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text measures, the probability that it is good, and whether to keep it."""
    kept = keep_good_documents(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "quality", *votes())
