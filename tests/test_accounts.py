"""Account changes against a sequential reference that applies one change at a time."""

import os
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from statline.operators.accounts import apply_account_changes


def sequential(base, changes):
    state = {}
    for user, password, admin in base:
        state[user.lower()] = (user, password, admin)
    rejected = []
    for cid, op, user, password, admin in sorted(changes, key=lambda c: c[0]):
        op_n = (op or "").strip().lower()
        key = user.lower()
        if op_n == "insert":
            if key in state:
                rejected.append(cid)
            else:
                state[key] = (user, password, admin)
        elif op_n == "update":
            if key in state:
                u, p, a = state[key]
                state[key] = (u, password if password is not None else p, admin if admin is not None else a)
        elif op_n == "delete":
            state.pop(key, None)
        else:
            rejected.append(cid)
    return sorted(state.values(), key=repr), sorted(rejected)


def run(spark, base, changes, bucket_size=4):
    b = spark.createDataFrame(base, "user string, password string, admin boolean")
    c = spark.createDataFrame(
        [(cid, op, u, p, a, datetime(2020, 1, 1)) for cid, op, u, p, a in changes],
        "change_id bigint, op string, user string, password string, admin boolean, changed_at timestamp",
    )
    snap, rej = apply_account_changes(b, c, bucket_size)
    return sorted([tuple(r) for r in snap.collect()], key=repr), sorted(r.change_id for r in rej.collect())


def test_rules(spark):
    # Made-up accounts and changes for the test.
    base = [("ann", "p1", False), ("bob", "p2", True)]
    changes = [
        (1, "insert", "ANN", "x", True),  # existing key: rejected
        (2, " Update ", "Bob", None, False),  # keeps password
        (3, "delete", "carl", None, None),  # missing: no-op
        (4, "insert", "Carl", "p3", None),
        (5, "upsert", "dan", "p4", True),  # unknown op: rejected
        (6, "delete", "ann", None, None),
        (7, "insert", "Ann", "p5", True),
        (8, "update", "zed", "p6", True),  # missing: no-op
    ]
    assert run(spark, base, changes) == sequential(base, changes)
    snap, rejected = run(spark, base, changes)
    assert rejected == [1, 5]
    assert ("Ann", "p5", True) in snap and ("bob", "p2", False) in snap and ("Carl", "p3", None) in snap


users = st.sampled_from(["ann", "Ann", "bob", "BOB", "cy"])
ops = st.sampled_from(["insert", "update", "delete", " INSERT ", "Delete", "upsert", ""])


@settings(max_examples=15, deadline=None)
@given(
    base=st.lists(st.tuples(st.sampled_from(["ann", "bob"]), st.sampled_from(["p", None]), st.booleans()),
                  unique_by=lambda t: t[0], max_size=2),
    steps=st.lists(st.tuples(ops, users, st.sampled_from(["q", "r", None]), st.sampled_from([True, False, None])),
                   max_size=12),
)
def test_matches_sequential(spark, base, steps):
    changes = [(i * 3 + 1, op, u, p, a) for i, (op, u, p, a) in enumerate(steps)]
    assert run(spark, base, changes) == sequential(base, changes)


def test_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    base = [tuple(r) for r in spark.read.parquet(f"{folder}/accounts.parquet").collect()]
    changes = [
        (r.change_id, r.op, r.user, r.password, r.admin)
        for r in spark.read.parquet(f"{folder}/account_changes.parquet").collect()
    ]
    assert run(spark, base, changes) == sequential(base, changes)


def test_hot_user_spread_over_buckets(spark):
    import random

    # Made-up change stream: one user holds most of the changes.
    rnd = random.Random(5)
    changes = []
    for i in range(1500):
        user = "hot" if rnd.random() < 0.8 else rnd.choice(["a", "b", "HOT"])
        changes.append((i, rnd.choice(["insert", "update", "delete"]), user, rnd.choice(["p", "q", None]), rnd.choice([True, None])))
    base = [("hot", "p0", False), ("a", "pa", True)]
    assert run(spark, base, changes, bucket_size=64) == sequential(base, changes)


def test_plan_windows_by_user_and_bucket(spark):
    b = spark.createDataFrame([("ann", "p", True)], "user string, password string, admin boolean")
    c = spark.createDataFrame(
        [(1, "insert", "bob", "p", True, datetime(2020, 1, 1))],
        "change_id bigint, op string, user string, password string, admin boolean, changed_at timestamp",
    )
    snap, _ = apply_account_changes(b, c)
    plan = snap._sc._jvm.PythonSQLUtils.explainString(snap._jdf.queryExecution(), "formatted")
    assert "Window" in plan
    assert "[key#" in plan and "bucket#" in plan
