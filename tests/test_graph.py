"""Connected components and bounded reachability against brute-force graph searches."""

import random

from ledgerlens.operators.graph import connected_components, reachable_within


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    names = [f"ACC_{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(110)]
    edges += [(names[i], names[i + 1]) for i in range(60, 90)]  # a long chain
    edges += [("ACC_000", n) for n in names[100:110]]  # a hub
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["account"]: (r["component_id"], r["component_size"]) for r in connected_components(df, "src", "dst").collect()}
    assert got == union_find(edges)


def test_reachability_matches_bfs(spark):
    rng = random.Random(3)
    names = [f"A{i}" for i in range(60)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    seeds = ["A1", "A2"]
    dist = {s: 0 for s in seeds}
    frontier = list(seeds)
    for hop in range(1, 4):
        nxt = {b for a, b in edges if a in frontier and b not in dist}
        for b in nxt:
            dist[b] = hop
        frontier = list(nxt)
    got = reachable_within(
        spark.createDataFrame([(s,) for s in seeds], "account string"),
        spark.createDataFrame(edges, "src string, dst string"),
        "src",
        "dst",
        3,
    )
    assert {r["account"]: r["hops"] for r in got.collect()} == dist


def test_fraud_ring_summary_matches_union_find_over_reference_rows(spark):
    from collections import Counter

    from compare import data_dir, duckdb_rows

    from ledgerlens.plans import over_tables, reference_sql

    root = data_dir("sf0.001")
    names, rows = duckdb_rows(root, reference_sql.FLAGGED_ROWS_SQL)
    at = {n: i for i, n in enumerate(names)}
    links = [(r[at["account_from"]], r[at["account_to"]]) for r in rows if r[at["is_flagged"]]]
    comp = union_find(links)
    expected_rows = Counter(comp[a][0] for a, _ in links)
    expected = {c: (size, expected_rows[c]) for c, size in set(comp.values())}
    got = {r["component_id"]: (r["accounts"], r["flagged_rows"]) for r in over_tables.fraud_ring_summary(spark, root).collect()}
    assert got == expected
