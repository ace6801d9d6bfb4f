"""The operators on small invented texts, against brute force, round trips and held-out accuracy."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from caresheet.llm import (archives, decontamination, license_scan, mixing,
                           quality_classifier, quality_rules, similarity_join, url_filter)

SCHEMA = "doc_id long, text string, source string, score double, size long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def invented(rng, count, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with near copies, ties, repeated rows, NULLs, a long text, and columns that clash with results."""
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = invented(rng, rng.choice([3, 12, 60, 150]))
        rows.append((i, text, f"s{i % 3}"))
        if i % 4 == 0:
            copy = text.split()
            copy[rng.randrange(len(copy))] = "changed"
            rows += [(100 + i, " ".join(copy), "s0"), (200 + i, text.upper(), None)]
    rows += [(300, None, "s1"), (301, "", "s1"), (302, " \n\t", None), (303, "one", "s2"), (304, "One", "s2"),
             (None, "a text without an id", "s1"), (305, invented(rng, 30_000), "s0"), rows[0], rows[0]]
    return spark.createDataFrame([(*row, 0.5, 7) for row in rows], SCHEMA).repartition(5).cache()


@pytest.fixture()
def none(docs):
    return docs.where("false")


def shingle_set(text, size):
    found = words(text)
    return frozenset(tuple(found[i:i + size]) for i in range(len(found) - size + 1)) or frozenset([tuple(found)] if found else [])


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_links_equal_brute_force(docs, none, size, percent):
    rows = [(row["doc_id"], shingle_set(row["text"], size)) for row in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = collections.defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        smallest[g] += [doc_id] if doc_id is not None else []
    want = collections.Counter((d, len(s), min(smallest[g], default=None)) for g, (d, s) in zip(group, rows, strict=True))
    assert collections.Counter(map(tuple, similarity_join.link_documents(docs, size, percent).collect())) == want
    assert similarity_join.link_documents(none, size, percent).count() == 0


def test_long_texts_that_share_a_phrase_are_told_apart_in_their_cell(spark):
    rng, phrase = random.Random(8), invented(random.Random(7), 40)
    # Made up for the test: long texts with a stock phrase, the last two of them near copies.
    texts = [f"{phrase} {invented(rng, 1500, 10_000)}" for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[-1] + " more"])), "doc_id long, text string")
    members = similarity_join.sketch_documents(docs, 5, 0.8).selectExpr(
        "1L key", "doc_id set_code", "doc_id label", "n_shingles", "sketch")
    assert [tuple(row) for row in similarity_join.near_in_cells(members, 80).collect()] == [(19, 20)]


def test_texts_are_joined_if_nearly_equal_but_not_for_a_phrase(spark):
    rng = random.Random(4)
    # Made up for the test: different texts with one stock phrase, and pairs of texts that share just over 80 % of their shingles.
    texts = [f"one stock phrase of six words {invented(rng, 400, 10_000)}" for _ in range(200)]
    pairs = []
    for count in [5, 7, 12, 20, 33, 47, 80, 150, 300, 700] * 20:
        text = invented(rng, count, 10_000)
        pairs += [text, f"{text} {invented(rng, (count - 4) // 4, 10_000)}".strip()]
    rows = spark.createDataFrame(list(enumerate(texts + pairs)), "doc_id long, text string")
    keys = {row["doc_id"]: set(row["keys"]) for row in similarity_join.sketch_documents(rows, 5, 0.8).collect()}
    assert sum(bool(keys[i] & keys[j]) for i in range(200) for j in range(i)) <= 10
    assert all(keys[i] & keys[i + 1] for i in range(200, len(keys), 2))


def test_texts_that_share_only_a_phrase_are_never_compared_whole(spark, monkeypatch):
    rng, compared = random.Random(3), []
    phrase, text = invented(rng, 40), invented(rng, 120, 10_000)
    # Made up for the test: a stock phrase in different texts, and one text with a near copy.
    rows = [(i, f"{phrase} {invented(rng, 80, 10_000)}") for i in range(40)] + [(50, text), (51, text + " more")]
    verify = similarity_join.verified_links

    def counted(pairs, *others):
        compared.append(pairs.count())
        return verify(pairs, *others)

    monkeypatch.setattr(similarity_join, "verified_links", counted)
    found = similarity_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == {i: min(i, 50) for i, _ in rows}
    assert compared == [1]


def test_measures_equal_brute_force(docs, none):
    def measures(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        return len(found), sum(map(len, found)), len(repeated)

    got = quality_rules.keep_good_documents(docs).select("doc_id", "n_words", "word_chars", "n_repeat_words")
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter(
        (row["doc_id"], *measures(row["text"])) for row in docs.collect())
    assert quality_rules.keep_good_documents(none).count() == 0


def test_only_texts_of_near_pairs_are_shuffled(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(i, invented(rng, 20)) for i in range(3000)]
    rows += [(3000 + i, f"{text} more") for i, text in rows[:5]]
    plans, landed = {}, similarity_join.landed

    def recorded(rows, purpose):
        plans[purpose] = rows._jdf.queryExecution().executedPlan().toString()
        return landed(rows, purpose)

    monkeypatch.setattr(similarity_join, "landed", recorded)
    # Room for the ids of near pairs, but not for those of all texts.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        linked = similarity_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {row["doc_id"]: row["component_id"] for row in linked.where("component_id != doc_id").collect()} == {
            3000 + i: i for i in range(5)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans["link-texts"] and "SortMergeJoin" not in plans["link-texts"]


def test_benchmark_items_are_found(spark, docs, none):
    rng = random.Random(9)
    items = [(i, invented(rng, 20 + i, 3000)) for i in range(6)] + [(6, None), (7, "too short")]
    texts = [(i, invented(rng, 50) + "\n" + text.upper() + " " + invented(rng, 50)) for i, text in items[:4]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    both = docs.select("doc_id", "text").union(spark.createDataFrame([(900 + i, t) for i, t in texts], "doc_id long, text string"))
    for block in (3, 2000):
        found = decontamination.find_items(both, benchmark, block_items=block)
        assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found.collect()} == {(900 + i, i, 50) for i in range(4)}
        assert decontamination.drop_contaminated(both, benchmark, block_items=block).count() == docs.count()
    assert decontamination.find_items(none, benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.where("false")).count() == 0


def test_mix_comes_near_its_targets(docs, none):
    mixed = mixing.mix_sources(docs, F.col("rank") % 3 + 1).cache()
    assert mixed.count() == docs.count()
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0
    for row in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                           F.sum("size").alias("size")).collect():
        assert abs(row["taken"] - row["target"]) <= 16 and row["target"] <= 3 * row["size"]
    total = mixing.mixed_texts(mixed).select(mixing.word_count("text").alias("n")).agg(F.sum("n")).first()[0]
    assert total == mixed.agg(F.sum("taken")).first()[0]
    assert mixing.mix_sources(none, F.lit(1)).count() == 0


def test_archives_round_trip(spark, scratch):
    large = "ä<p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a.org/x", large), (2, "http://b.org/", large), (3, None, None), (4, "http://a.org/x\ny", "short"),
            (5, "http://a.org/x", "short"), (None, "odd", large)]
    pages = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "page_id long, url string, html string, t long")
    index = archives.archive_pages(pages.withColumn("captured_at", F.timestamp_seconds("t")), f"{scratch}/warc").collect()
    want = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == large and page_id != 2
        want.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                  2 if revisit else None))
    assert {tuple(row[:5]) for row in index} == want
    order = [(row["url_key"], row["captured_at"]) for row in index]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted((rng.randrange(9), run, i) for i in range(rng.randrange(6))) for run in range(count)]
        assert list(archives.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_classifier_tells_held_out_texts_apart(spark, docs, none):
    rng = random.Random(2)
    rows = [(f"{invented(rng, 40)} {'!! ** buy' if i % 2 else ''} {invented(rng, 5)}", 1 - i % 2) for i in range(300)]
    labelled = spark.createDataFrame(rows, "text string, label int")
    weights = quality_classifier.train_classifier(labelled.limit(200))
    scores = [(row["score"], row["label"]) for row in quality_classifier.score_texts(labelled, weights).collect()]
    assert sum((score >= 0.5) == bool(label) for score, label in scores) > 290
    scored = quality_classifier.score_texts(docs, weights)
    assert scored.count() == scored.where("score between 0 and 1").count() == docs.count()
    assert set(scored.columns) == set(docs.columns)
    assert not quality_classifier.train_classifier(labelled.where("false")).any()
    assert quality_classifier.score_texts(none, weights).count() == 0


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://A.example.com/de/1?x=1", "http://example.net/en/2", "https://x.net/fr/", "http://net", "http://b.org/fr/3#a",
            "http://c.org/es/", "no url", None, "http://example.com?u=http://x.net/"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls * 30)], "page_id long, url string")
    got = {row["url"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in url_filter.judge_urls(pages).collect()}
    assert got[urls[0]] == ("a.example.com", "/de/1", "example.com/de/", "block")
    assert got[urls[1]] == ("example.net", "/en/2", "example.net/en/", "allow")
    assert got[urls[2]][2:] == ("net/", "block") and got[urls[3]][:3] == ("net", "", None)
    assert got[urls[4]][2:] == ("org/fr/", "allow") and got[urls[8]][:3] == ("example.com", "", None)
    assert got[None][:3] == got["no url"][:3] == ("", "", None)
    assert url_filter.judge_urls(pages.where("false")).count() == 0


def test_notices_are_found_wherever_they_stand(spark, docs, none):
    rng = random.Random(8)
    rows = [(i * 10 + k, f"{invented(rng, 30 + k)} {text.upper() if k % 2 else text} {invented(rng, 20)}")
            for i, (_, text) in enumerate(license_scan.NOTICES) for k in range(8)]
    found = license_scan.scan_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["notice"]) for r in found.collect()} == {
        (doc_id, license_scan.NOTICES[doc_id // 10][0]) for doc_id, _ in rows}
    assert license_scan.scan_notices(docs).count() == license_scan.scan_notices(none).count() == 0
