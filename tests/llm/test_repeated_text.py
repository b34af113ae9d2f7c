"""Repeated strings and passages against brute force on small tables."""

import random

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages, repeated_text
from ledgerlens.llm.suffixes import equal_windows


def brute_force(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            w = data[p:p + length]
            if w in seen:
                gone[p:p + length] = [True] * length
            seen.add(w)
        out[i] = bytes(b for b, g in zip(data, gone) if not g), sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
    return out


@pytest.mark.parametrize(("frequent", "rows_per_match", "batch_bytes"), [(20_000, 200_000, 8_000_000), (5, 200_000, 2_000), (2, 1, 500), (20_000, 1, 1)])
def test_repeats_match_brute_force(spark, monkeypatch, frequent, rows_per_match, batch_bytes):
    monkeypatch.setattr(repeated_text, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_text, "ROWS_PER_MATCH", rows_per_match)
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(repeated_text, "WINDOWS_PER_SORT", 500)
    rng = random.Random(9)
    letters = "abcdefgh é"
    passages = ["".join(rng.choices(letters, k=rng.randrange(60, 260))) for _ in range(6)]
    rows = []
    for i in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices(letters, k=rng.randrange(150))) for _ in range(4)]
        rows.append("".join(parts))
    rows += [rows[3], rows[3][:-1], None, "", "a" * 400, "ab" * 300, "xa" + "ab" * 90, "short", passages[0], "日本" * 60 + "a"]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(3)
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in repeated_text.remove_repeats(df).collect()}
    assert got == brute_force(rows, 100)


def test_repeats_of_empty_table_and_null_ids(spark):
    df = spark.createDataFrame([(None, "z" * 99 + "y" * 99), (1, "z" * 99 + "y" * 99)], "doc_id long, text string")
    assert [len(r["kept"]) for r in repeated_text.remove_repeats(df).collect()] == [198, 198]
    assert repeated_text.remove_repeats(df.where("false")).collect() == []


def test_equal_windows_are_exactly_the_repeated_ones():
    rng = random.Random(10)
    for depth in (24, 30, 100):
        block = bytes(rng.choices(b"ab", k=150))
        data = b"".join(block[: rng.randrange(150)] + bytes(rng.choices(b"ab", k=5)) for _ in range(20)) + b"\0" * 8
        starts = np.arange(len(data) - 8 - depth)
        got = {}
        for windows, group in equal_windows(data, starts, depth):
            for w, g in zip(windows.tolist(), group.tolist()):
                got.setdefault((id(group), g), set()).add(w)
        want = {}
        for s in starts.tolist():
            want.setdefault(data[s:s + depth], set()).add(s)
        assert sorted(map(sorted, got.values())) == sorted(sorted(v) for v in want.values() if len(v) > 1)


def test_repeated_passages_are_cut(spark):
    rng = random.Random(12)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passages = [prose(70) for _ in range(4)]
    rows, holders = [], {}
    for i in range(60):
        words = prose(120)
        if i % 3 == 0:
            at = rng.randrange(120)
            holders[i] = i // 3 % 4
            words[at:at] = passages[holders[i]]
        rows.append((i, " ".join(words).replace(" w1", "\n\nW1")))
    rows += [(60, None), (61, ""), (None, rows[0][1]), (62, "x " * 500), (63, rows[1][1])]
    df = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int")
    found = repeated_passages.find_repeated_passages(df).collect()
    firsts = {p: min(i for i in holders if holders[i] == p) for p in range(4)}
    late = {i for i, p in holders.items() if firsts[p] != i}
    assert {r["doc_id"] for r in found} - {62} == late | {63}
    assert all(holders[r["kept_doc_id"]] == holders[r["doc_id"]] for r in found if r["doc_id"] in late)
    cut = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeated_passages(df).collect()}
    for i, text in rows:
        if i in late:
            assert len(cut[i].split()) < 120 + 40  # most of the passage went
            assert set(text.lower().split()) - set(cut[i].lower().split()) <= set(passages[holders[i]]) | {text.lower().split()[0]}
        elif i not in (62, 63):
            assert cut[i] == text
    assert cut[63] is not None and len(cut[63].split()) < 15
    assert repeated_passages.find_repeated_passages(df.where("false")).collect() == []


def test_bands_reach_the_wanted_recall():
    assert repeated_passages.bands_for(0.75, 0.98) == 3 and repeated_passages.bands_for(0.5, 0.75) == 2


def test_similar_paragraphs_nearly_always_share_a_band():
    rng = np.random.default_rng(3)
    functions = repeated_passages.sh.multipliers(repeated_passages.bands_for(0.75, repeated_passages.RECALL), seed=11)
    # Sets of 14 with 12 in common: a similarity of 0.75.
    values = rng.integers(0, 2**63, (8000, 16), dtype=np.uint64)
    met = np.zeros(len(values), dtype=bool)
    for f in functions:
        hashed = values * f
        met |= hashed[:, :14].min(axis=1) == hashed[:, 2:].min(axis=1)
    assert (~met).sum() <= 10


def test_linked_groups_match_brute_force():
    rng = np.random.default_rng(5)
    sets, band = [], []
    for b in range(40):
        base = rng.integers(0, 2**63, 14, dtype=np.uint64)
        for _ in range(int(rng.integers(1, 25))):
            # Variants of one passage, some with much text of their own.
            kept = base[rng.random(14) < rng.choice([0.3, 0.9, 1.0])]
            own = rng.integers(0, 2**63, int(rng.integers(0, 5)) + (len(kept) == 0), dtype=np.uint64)
            sets.append(np.unique(np.concatenate([kept, own])))
            band.append(b)
    label = repeated_passages.linked_groups(np.array(band), np.array([len(s) for s in sets]), np.concatenate(sets), 75)
    want = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if band[i] == band[j] and 100 * common >= 75 * (len(a) + len(sets[j]) - common):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert label.tolist() == want and len(set(want)) < len(want)


def test_blocks_of_a_busy_band_find_the_same_passages(spark):
    rng = random.Random(3)
    passage = [f"w{rng.randrange(5000)}" for _ in range(60)]
    rows = []
    for i in range(50):
        words = list(passage)
        words[rng.randrange(60)] = f"edit{i}"
        rows.append((i, " ".join([f"v{rng.randrange(5000)}" for _ in range(40)] + words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    whole, blocks = (repeated_passages.find_repeated_passages(df, block_kinds=n).collect() for n in (4000, 7))
    assert whole and sorted(whole) == sorted(blocks)
