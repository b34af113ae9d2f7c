"""Near duplicates against brute force on small tables."""

import random


from ledgerlens.llm.near_duplicates import Banding, near_duplicates


def brute_force(rows, percent=75):
    sets = []
    for i, text in rows:
        w = tuple((text or "").encode().lower().split())
        sets.append((i, {w[k:k + 5] for k in range(max(1, len(w) - 4))} if w else set()))
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, s in sets:
        for b, t in sets:
            if a < b and s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def mutated(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randrange(60, 200))
        rows += [mutated(rng, base, rng.randrange(0, 9)) for _ in range(rng.randrange(1, 15))]
    base = rng.choices(vocabulary, k=150)
    rows += [mutated(rng, base, rng.randrange(0, 12)) for _ in range(90)]
    rows += [None, "", " \t\n", "one two", "One  TWO", "one two three", "a b c d e", "a b c d e f", rows[0], rows[0].upper(), "x " * 9000]
    rng.shuffle(rows)
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    monkeypatch.setattr("ledgerlens.llm.near_duplicates.BLOCK_ROWS", 32)  # so that clusters span several blocks
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(df).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "other words")], "doc_id long, text string")
    got = sorted((r["doc_id"] or -1, r["component_id"] or -1, r["kept"]) for r in near_duplicates(df).collect())
    assert got == [(-1, -1, False), (-1, 4, False), (4, 4, True)]
    assert near_duplicates(df.where("false")).collect() == []


def test_default_banding_finds_pairs_at_the_threshold():
    assert Banding().recall(0.75) > 0.999 and Banding().recall(0.2) < 0.05
