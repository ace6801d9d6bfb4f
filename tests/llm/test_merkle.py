"""The dataset manifest against a plain Merkle tree."""

import hashlib

import pytest

from caresheet.llm import merkle

SCHEMA = "id long, kind string, text string, seen string, leaf string, tree int, place int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def reduced(digests):
    while len(digests) > 1:
        digests = [digest(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


def build(spark, rows):
    return spark.createDataFrame([(*row, "other", 1, 2) for row in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize(("size", "block_levels"), [(1, 12), (2, 12), (11, 12), (2, 1), (11, 1)])
def test_digests_equal_a_plain_tree(spark, size, block_levels):
    kinds = [None, "a", "é"]
    rows = [(i, kinds[i % 3], [None, "", "long " * 2000, "ü"][i % 4], None) for i in range(size)]
    rows = [(i, kind, text, "changed" if i == 4 else text) for i, kind, text, _ in rows]
    proven = merkle.manifest(build(spark, rows), ["id", "text"], "id", "kind", {"text": "seen"}, block_levels)
    got = {row["key"]: row for row in proven.collect()}
    subroots = {kind: reduced([leaf(i, text) for i, k, text, _ in rows if k == kind]) for kind in {r[1] for r in rows}}
    root = reduced([subroots[kind] for kind in kinds if kind in subroots])
    assert len(got) == size
    for i, kind, text, _ in rows:
        row = got[i]
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf(i, text), subroots[kind], root)
        assert merkle.fold(row["leaf"], row["proof"], row["sides"]) == root
        assert (row["folded"] == root) == (i != 4)


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(5, "a", "x", "x")] * 3 + [(None, "a", "y", "y"), (None, "b", "y", "z")]
    got = merkle.manifest(build(spark, rows), ["id", "text"], "id", "kind", {"text": "seen"}).collect()
    assert len(got) == 5
    assert sum(r["folded"] == r["root"] for r in got) == 4
    assert {r["subroot"] for r in got} == {reduced([leaf(None, "y")] + [leaf(5, "x")] * 3), leaf(None, "y")}


def test_empty_table(spark):
    assert merkle.manifest(build(spark, []), ["id", "text"], "id", "kind").count() == 0
