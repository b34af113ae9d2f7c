"""Text operators on small tables, against brute force, round trips and planted cases."""

import math
import os
import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import contamination, licences, packing, quality, sharding, toxicity, vector_search

WORDS = "river stone cloud amber field winter lamp garden paper silver harbour window orange market".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


# --- vector search


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-4, 5, 6).tolist()) for i in range(1300)] + [(2000, None), (None, [1] * 6), (2001, [1, 1]), (1, [0] * 6)]
    got = defaultdict(list)
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    for r in vector_search.top_k(df, F.col("id") % 100 == 0, k=5).orderBy("rank").collect():
        got[r["query_id"]].append((r["rank"], r["id"], r["score"]))
    valid = [(i, v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None]
    for q, v in valid:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in valid if i != q)[:5]
            assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert 2000 not in got


def test_top_k_of_few_or_no_rows(spark):
    schema = "id long, vector array<long>"
    assert vector_search.top_k(spark.createDataFrame([], schema), F.col("id") == 0).collect() == []
    two = spark.createDataFrame([(0, [2]), (1, [3])], schema)
    assert [tuple(r) for r in vector_search.top_k(two, F.col("id") == 0).collect()] == [(0, 1, 1, 6)]


def test_quantize_rejects_vectors_that_are_not_finite(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(vector_search.quantize(F.col("v"))).collect()]
    assert got == [[512, -1], None, None, None, None, []]


# --- toxicity


def test_segment_search_takes_linear_time():
    """Scattered words that never join: the work per word must not grow with the text."""
    def seconds(n):
        begin = time.process_time()
        toxicity.maximal_segments(list(range(0, 20 * n, 20)), [1.0] * n, -0.5)
        return time.process_time() - begin

    assert seconds(160_000) < 40 * seconds(16_000) + 0.5


# --- packing


def packed(spark, texts, capacity=64):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    return packing.pack_documents(df, capacity=capacity).collect()


def test_packed_pieces_rebuild_the_documents(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(80)]
    texts += [None, "", "  \n\t x  y ", "a<|endoftext|>b <|endoftext|> c", "กำ \U0001f600‍ ١² don't WE'LL", "z" * 3000, texts[0]]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed(spark, texts):
        ids = np.frombuffer(bytes(r["ids"]), "<u4").tolist()
        assert len(ids) == r["length"] > 0
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((ids for _, ids, _ in sorted(pieces[i])), []) == want
        assert {n for *_, n in pieces[i]} == {len(want)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(n for p in sequences.values() for _, n in p)
    assert len(sequences) <= math.ceil(total / 64) + 4


def test_packing_balances_cost(spark):
    lengths = np.array([60] * 4 + [30] * 8 + [10] * 12)
    placed = packing.balance(lengths, 100, 1 / 100)
    cost = defaultdict(float)
    for _, _, n, seq, _ in placed:
        cost[seq] += n + n * n / 100
    assert max(cost.values()) < 1.3 * min(cost.values())
    assert packed(spark, []) == []


# --- sharding


def test_new_shard_takes_rows_only_into_itself(spark):
    old = sharding.even_cluster(2, 2, 2)
    new = sharding.add_region_shard(old)
    rows = spark.range(20000).select(sharding.shard_of(F.col("id"), old).alias("a"), sharding.shard_of(F.col("id"), new).alias("b")).collect()
    assert all(r["a"] == r["b"] or r["b"] == 8 for r in rows)
    counts = np.bincount([r["a"] for r in rows], minlength=8)
    assert counts.min() > 2200 and counts.max() < 2800
    assert 1900 < sum(r["b"] == 8 for r in rows) < 2550


def test_weights_move_rows_only_through_their_own_subtree(spark):
    rack = lambda name, *shards: sharding.Rack(name, tuple(sharding.Shard(i, w) for i, w in shards))
    tree = lambda w: sharding.Cluster((
        sharding.Region("east", (rack("e1", (0, 1.0), (1, w)), rack("e2", (2, 1.0)))), sharding.Region("west", (rack("w1", (3, 2.0), (4, 0.0)),)),
    ))
    rows = spark.range(5000).select(sharding.shard_of(F.col("id"), tree(1.0)).alias("a"), sharding.shard_of(F.col("id"), tree(3.0)).alias("b")).collect()
    assert 4 not in {r["a"] for r in rows}
    assert all(r["b"] != 3 for r in rows if r["a"] != 3)  # nothing moves into the region that did not change


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 700, i % 3) for i in range(1000)] + [(None, 0)], "doc_id long, shard int")
    slots = defaultdict(list)
    for r in sharding.with_slots(rows, "shard", "doc_id").collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 1001


# --- classifiers


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        text = prose(rng, 80)
        rows.append((i, text if i % 3 else " ".join(w.upper() + "!!" for w in text.split()), int(i % 3 > 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = quality.train(df.select("doc_id", "text"), df.where("doc_id < 400").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score(df, weights).collect()}
    assert all((scores[i] > 0.5) == bool(y) for i, _, y in rows if i >= 400)
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "!!! " * 9)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, weights).collect())
    assert (quality.train(df, df.select("doc_id", F.lit(None).cast("int").alias("label"))) == 0).all()


def test_toxic_passages_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        words = prose(rng, 200).split()
        if i % 5 == 0:
            words[50:50] = rng.choices(["vile", "Rotten!", "hateful,"], k=6)  # made-up insults for the test
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id < 350").select("doc_id", "label"))
    got = {r["doc_id"]: r for r in toxicity.score(df, model).collect()}
    for i, _, toxic in rows[350:]:
        assert (got[i]["score"] >= 0.5) == bool(toxic)
    assert [(s["first_word"], s["last_word"]) for s in got[400]["segments"]] == [(50, 55)]
    odd = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert all(r["score"] < 0.5 and r["segments"] == [] for r in toxicity.score(odd, model).collect())
    nothing = toxicity.train(df, df.where("false").select("doc_id", "label"))
    assert all(r["score"] < 0.5 for r in toxicity.score(odd, nothing).collect())


def test_rare_insults_and_scattered_passages_count(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = prose(rng, 200).split()
        if i % 5 == 0:
            # Made-up insults for the test; every twelfth toxic text is of a smaller language.
            words[50:50] = ["gemein", "garstig", "ekelhaft", "elend"] if i % 60 == 0 else rng.choices(["vile", "rotten", "hateful"], k=6)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(df.select("doc_id", "text"), df.where("doc_id < 480").select("doc_id", "label"))
    got = {r["doc_id"]: r["score"] for r in toxicity.score(df, model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[480:])
    weak = toxicity.ToxicityModel({"vile": 2.0}, -1.0, decay=1.0, density=1e-3, slope=1.0, intercept=-5.0)
    clean = prose(rng, 20_000).split()
    scattered = [w for i, c in enumerate(clean) for w in ((c, "vile") if i % 200 == 0 else (c,))]
    texts = spark.createDataFrame([(1, " ".join([*clean, "vile"])), (2, " ".join(scattered))], "doc_id long, text string")
    assert [r["score"] >= 0.5 for r in toxicity.score(texts, weak).orderBy("doc_id").collect()] == [False, True]
    assert [r["doc_id"] for r in toxicity.drop_toxic(texts, weak).collect()] == [1]


def test_segments_match_recursive_definition():
    def recursive(scores, shift=0):
        """The best segment (shortest on ties), then those left and right of it."""
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return recursive(scores[:a], shift) + [(a + shift, b - 1 + shift, best[0])] + recursive(scores[b:], shift + b)

    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.choice([-2, -2, -2, 3, 5, 1]) for _ in range(rng.randrange(12))]
        at = [i for i, s in enumerate(scores) if s > 0]
        assert toxicity.maximal_segments(at, [scores[i] for i in at], -2) == recursive(scores)


# --- benchmark leaks


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(7)
    items = [prose(rng, 30) for _ in range(20)]
    edited = items[1].replace("river", "rivr", 1).replace("stone", "stoone", 1).replace("lamp", "lxmp", 1)
    half = items[2][: len(items[2]) // 2]
    docs = [
        (0, prose(rng, 50) + " " + items[0].upper().replace(" ", "\n\n ") + " " + prose(rng, 50)),
        (1, prose(rng, 40) + " " + edited + " " + prose(rng, 9)), (2, half + " " + prose(rng, 80)), (3, None), (4, ""), (5, prose(rng, 3000)),
        (6, items[3]), (6, items[3] + " " + items[4]), (None, items[5]),
    ]
    bench = [(i, t) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, "..."), (6, items[0])]
    found = contamination.find_leaks(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"), spark.createDataFrame(bench, "item_id long, text string")
    ).collect()
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["item_id"], r["edits"] > 0) for r in found)
    assert got == [(-1, 5, False), (0, 0, False), (0, 6, False), (1, 1, True), (6, 3, False), (6, 3, False), (6, 4, False)]
    empty = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), empty).collect() == []


def test_banded_edits_equal_full_alignment():
    def full(item, region):
        cost = [0] * (len(region) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(region, 1):
                new.append(min(cost[j - 1] + (c != d), cost[j] + 1, new[j - 1] + 1))
            cost = new
        return min(cost)

    rng = random.Random(8)
    for _ in range(300):
        item = bytes(rng.choice(b"abc") for _ in range(12))
        region = list(bytes(rng.choice(b"abc") for _ in range(rng.randrange(3))) + item)
        for _ in range(rng.randrange(4)):
            region[rng.randrange(len(region))] = rng.choice(b"abc")
        if rng.random() < 0.5:
            del region[rng.randrange(len(region))]
        region = bytes(region)
        got = contamination.banded_edits(item, region, 6)
        assert got is not None and got[0] == full(item, region)


# --- licences


def test_licences_are_matched_and_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x/y/code.py", "no notice"), ("a/x/own.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("a/z/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("a/z/deep/f", ""), ("b/f", None),
        ("b/f", "licensed electricians wanted near the old harbour today"), (None, "Released under the MIT License."), ("top", "x"),
    ]
    df = spark.createDataFrame([(*f, "q") for f in files], "path string, text string, licence string")
    got = {r["path"]: (r["licence"], r["found_in"]) for r in licences.scan_licences(df).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/x/y/code.py": ("MIT", "a/LICENSE"), "a/x/own.py": ("Apache-2.0", "a/x/own.py"),
        "a/z/COPYING": ("GPL-3.0", "a/z/COPYING"), "a/z/deep/f": ("GPL-3.0", "a/z/COPYING"), "b/f": (None, None), "top": (None, None),
    }
    assert licences.scan_licences(df.where("false")).collect() == []


def test_whole_licence_files_and_long_notices_are_named(spark):
    texts = dict(licences.templates()[:len(licences.FULL_TEXTS)])
    files = [(f"{name}/LICENSE", text) for name, text in texts.items()]
    headers = {
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "GPL-3.0": (
            "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
            "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
        ),
        "MIT": " ".join(texts["MIT"].split("\n\n")[2].split()),
    }
    files += [(f"{name}/header.py", f"import os\n\n{text}\n\nprint(os.name)") for name, text in headers.items()]
    short = ["This work is licensed under the GNU General Public License, version 3.", "Released under the MIT License.", headers["MIT"]]
    files += [(f"many/{i}", f"old harbour {i}\n{short[i % 3]}\nnew town") for i in range(300)]
    got = {r["path"]: r["licence"] for r in licences.match_notices(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: n for p, n in got.items() if not p.startswith("many/")} == {p: p.split("/")[0] for p, _ in files if not p.startswith("many/")}
    assert all(got[f"many/{i}"] == ("GPL-3.0", "MIT", "MIT")[i % 3] for i in range(300))


def test_item_that_starts_at_the_end_of_a_text():
    assert contamination.banded_edits(b"a passage much longer than its region", b"a pass", 3) is None


def test_quality_features_depend_on_word_order():
    words = quality._Words()
    one, other = (set(quality._features(t, words)[0].tolist()) for t in ("red fish swim far", "far fish red swim"))
    assert one != other and len(one & other) >= 5  # the words themselves are the same
