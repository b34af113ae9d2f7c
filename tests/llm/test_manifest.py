"""The Merkle manifest against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests):
    """Root, and for every leaf its siblings from the bottom up."""
    siblings, below, nodes = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for r in runs:
            for i in range(r, min(r + 8, len(nodes))):
                for leaf in below[i]:
                    siblings[leaf] += nodes[r:i] + nodes[i + 1 : r + 8]
        nodes, below = [h(*nodes[r : r + 8]) for r in runs], [sum(below[r : r + 8], []) for r in runs]
    return nodes[0], siblings


def expected(rows):
    """key -> leaf, subroot, root, digest of all siblings."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: b"" if g is None else b"1" + g.encode())
    trees = {}
    for g in groups:
        members = sorted((k, d) for k, gg, d in rows if gg == g)
        trees[g] = (members, *plain_tree([d for _, d in members]))
    root, above = plain_tree([trees[g][1] for g in groups])
    return {
        k: (d, subroot, root, h(*(own + above[i])))
        for i, g in enumerate(groups)
        for members, subroot, siblings in [trees[g]]
        for (k, d), own in zip(members, siblings)
    }


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 5000, "é": 65, "": 1, None: 4096, "z": 4097}, {f"g{i}": 1 + i % 9 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows, key = [], 0
    for g, n in sizes.items():
        for _ in range(n):
            rows.append((key * 7919 % 100_003, g, h(str(key))))
            key += 1
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5)
    df = df.withColumn("root", F.lit("an extra column")).withColumn("part", F.lit(1))
    got = manifest.with_witnesses(df).select(
        "doc_id", "leaf", "subroot", "root", manifest.witness_digest().alias("siblings"), manifest.fold("leaf").alias("folded"), manifest.fold(F.lit("x")).alias("changed")
    ).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] == want[r["doc_id"]]
        assert r["folded"] == r["root"]
        assert r["changed"] != r["root"] or len(rows) == 1


def test_digest_keeps_values_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None), ("é", "")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(manifest.digest_of("a", "b")).collect()]
    assert got == [h("1:a", "2:bc"), h("2:ab", "1:c"), h("-", "1:-"), h("1:-", "-"), h("0:", "-"), h("2:é", "0:")]


def test_no_rows_and_repeated_keys(spark):
    schema = "doc_id long, lang string, leaf string"
    assert manifest.with_witnesses(spark.createDataFrame([], schema)).collect() == []
    twice = [(1, "en", "b"), (1, "en", "a"), (None, "en", "c")]
    got = manifest.with_witnesses(spark.createDataFrame(twice, schema)).select("leaf", "root").collect()
    assert {r["leaf"] for r in got} == {"a", "b", "c"} and {r["root"] for r in got} == {h("c", "a", "b")}
