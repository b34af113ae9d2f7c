"""Money mules and case files against brute force over small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

from rows import raw_df, raw_row

from ledgerlens.operators import investigations
from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.fraud import flag_fraud
from ledgerlens.operators.warehouse import customer_profile_history

START = dt.datetime(2025, 2, 10)


def at(seconds):
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def test_pass_through_accounts_equal_brute_force(spark):
    rng = random.Random(8)
    moments = [0, 1, 3599, 3600, 86_400, 86_401, 86_399, 90_000, 172_800, 172_801] + [rng.randrange(260_000) for _ in range(60)]
    moves = []
    for i in range(400):
        # One busy account, ties within a second, and amounts that nearly cancel out.
        a, b = rng.sample(["BUSY", "BUSY", "A", "B", "C"], 2)
        if a != b:
            moves.append((rng.choice(moments), a, b, rng.choice([100.0, 90.0, 89.99, 10.01, 0.1])))
    rows = [raw_row(i, ts=at(t), amount=m, account=a, to=b) for i, (t, a, b, m) in enumerate(moves)]
    rows += [raw_row(900, ts="junk", account="A"), raw_row(901, ts=at(5), amount=float("inf"), to="A"), raw_row(902, ts=at(5), status="failed", to="A")]
    want = defaultdict(dict)
    for t, account, _, _ in moves:
        window = [m for m in moves if t - 86_400 <= m[0] <= t]
        sent, received = (sum(round(m[3] * 100) for m in window if m[side] == account) for side in (1, 2))
        if sent <= received and sent * 10 >= received * 9:
            want[account][t] = sent
    got = {r["account"]: tuple(r)[1:] for r in investigations.pass_through_accounts(clean(raw_df(spark, rows))).collect()}
    assert want and got == {a: (len(w), max(w.values()) / 100, START + dt.timedelta(seconds=min(w))) for a, w in want.items()}


def test_open_case_files(spark):
    night, day = "2025-02-10 02:00:00", "2025-02-10 12:00:00"
    rows = [
        raw_row(1, ts=night), raw_row(2, ts=night), raw_row(2, ts=night), raw_row(3, ts=day), raw_row(4, ts="junk"),
        raw_row(5, ts=day, account="ACC_2", customer_id="CUST_2"), raw_row(6, ts="2025-02-11 02:00:00"), raw_row(3, ts=day),
    ]
    flagged = flag_fraud(clean(raw_df(spark, rows)))
    opened = dt.datetime(2025, 3, 1)
    cases = [(i, t, opened, o, None) for i, (t, o) in enumerate([
        ("T0003", " Open "), ("T0003", "confirmed"), ("T0002", "open"), ("T0004", "OPEN"), ("T0009", "open"), ("T0005", "open"), ("T0006", "Confirmed"), ("T0001", "rejected"), ("T0001", None),
    ])]
    cases = spark.createDataFrame(cases, "case_id long, transaction_id string, opened_at timestamp, outcome string, loss_amount double")
    profiles = [("CUST_1", None, 1, "Oslo", "basic", None, True, dt.datetime(2025, 2, 10, 2)), ("CUST_1", None, 1, "Rome", "gold", None, True, dt.datetime(2025, 2, 10, 12))]
    profiles = spark.createDataFrame(profiles, "customer_id string, full_name string, age int, city string, account_tier string, join_date date, is_active boolean, updated_at timestamp")
    found = investigations.open_case_files(cases, flagged, customer_profile_history(profiles)).collect()
    got = sorted((r["case_id"], r["transaction_id"], r["account_tier"], r["home_city"], r["earlier_flagged"], r["other_frauds"]) for r in found if r["case_id"] != 4)
    assert got == [
        (0, "T0003", "gold", "Rome", 3, 1), (0, "T0003", "gold", "Rome", 3, 1),
        (2, "T0002", "basic", "Oslo", 0, 2), (2, "T0002", "basic", "Oslo", 0, 2),
        (3, "T0004", None, None, 0, 2), (5, "T0005", None, None, 0, 0),
    ]
    assert [tuple(r) for r in found if r["case_id"] == 4] == [(4, "T0009", opened) + (None,) * 13]
