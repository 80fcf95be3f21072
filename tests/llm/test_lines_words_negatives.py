import itertools
import random
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA
from pyspark.sql import functions as F

from statline.llm import lines, negatives, variants


def expected_lines(rows, long, found):
    key = lambda line: "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\v\f\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= long and i is not None:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if i is None or len(h := holders.get(key(x), ())) < found or max(h) == i]
        out.append((i, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_lines_equal_a_count_of_all(spark, monkeypatch):
    rng = random.Random(3)
    common = [f"Line {i} É" + "x" * rng.randrange(4, 14) for i in range(12)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (None, "\n".join(common))]
    for i in range(3, 60):
        own = [rng.choice([str.upper, str.lower, str])(rng.choice(common)) if rng.random() < 0.6 else f"own line {rng.random()}" for _ in range(rng.randrange(1, 9))]
        rows.append((i, "\n".join(rng.choice(["", " ", "\t", " "]) + x + rng.choice(["", "\r"]) for x in own)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], f"{SCHEMA}, digest string").repartition(5)
    want = expected_lines(rows, 15, 5)
    assert sum(r[2] for r in want) > 30
    assert sorted(map(tuple, lines.remove_repeats(docs, long=15).collect()), key=repr) == want
    # A filter that is far too small sends more lines to the count, with the same result.
    assert sorted(map(tuple, lines.remove_repeats(docs, long=15, bits=64 * 8).collect()), key=repr) == want
    monkeypatch.setattr(lines, "SENT", 0)  # joined instead of sent
    assert sorted(map(tuple, lines.remove_repeats(docs, long=15).collect()), key=repr) == want


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a long line that repeats")] * 6 + [(2, "a long line that repeats")]
    got = lines.remove_repeats(spark.createDataFrame(rows, SCHEMA), long=10)
    assert got.where("n_dropped > 0").count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcdeñÀ") for _ in range(rng.randrange(6, 12))) for _ in range(40)]
    typed = []
    for w in base:
        typed += [w] * rng.choice([1, 2, 30, 400])
        for _ in range(12):
            i, kind = rng.randrange(len(w)), rng.randrange(3)
            other = w[:i] + ["", rng.choice("abcdeñÀ") + w[i], rng.choice("abcdeñÀ")][kind] + w[i + 1 :]
            typed += [other, other.upper() if other.isascii() else other] * rng.choice([1, 1, 3])
            typed += ["".join(rng.sample(w, len(w)))] * 2
    rng.shuffle(typed)
    rows = [(i, " ".join(typed[i::50])) for i in range(50)] + [(60, None), (61, ""), (62, "1 short-words!")]
    got = {r.word: tuple(r)[1:] for r in variants.group(spark.createDataFrame(rows, SCHEMA)).collect()}
    counts = {w: n for w, n in Counter("".join(c.lower() if c < "\x80" else c for c in w) for w in typed).items() if n >= 2 and len(w) >= 7}
    assert set(got) == set(counts)
    links = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            links[a].append(b)
            links[b].append(a)
    form = {}
    for w, others in links.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        assert got[w] == (form[w], root, counts[w], len(links[w]), counts.get(form[w])), w
    assert sum(f is not None for f in form.values()) > 20
    assert variants.group(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", [1, 40_000])
def test_negatives_equal_a_full_ranking(spark, scale, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in ((centers[i % 6] + rng.normal(size=5) * 0.2) * scale).round(1)], int(rng.integers(3))) for i in range(400)]
    rows += [(1000 + i, rows[7][1], i % 3) for i in range(40)]  # ties
    odd = [(2000, None, 1), (2100, [None] * 5, 1), (2200, [float("nan")] * 5, 1), (2300, [1.0], 1), (2400, rows[0][1], None)]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, embedding array<float>, label int")
    got = {}
    for r in negatives.mine(table, F.col("vec_id") % 100 == 0, tree=70).collect():
        got.setdefault((r.anchor_id, r.positive_id), {})[r["rank"]] = (r.negative_id, r.positive_score, r.negative_score)
    keys, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    values = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    for i in np.flatnonzero(keys % 100 == 0):
        score = values @ values[i]
        order = [j for j in np.lexsort((keys, -score)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 30 * int(score[p]) <= 100 * int(score[j]) <= 90 * int(score[p])][:10]
            if fit:
                assert got.pop((keys[i], keys[p])) == {n + 1: (keys[j], score[p], score[j]) for n, j in enumerate(fit)}
    assert not got
    assert negatives.mine(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_copies_of_one_vector_make_a_tree():
    center, radius, first, last = negatives.grow(np.ones((5, 3)))
    assert sorted(center[first == last]) == [0, 1, 2, 3, 4] and not radius.any()
