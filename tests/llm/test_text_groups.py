import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
from corpus import SCHEMA, documents
from pyspark.sql import functions as F

from statline.llm import decontaminate, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_groups(rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_repeats_equal_a_scan_in_order(spark):
    rows = documents(3)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    seen, want = set(), {}
    for i, text in sorted(rows):
        w = WORD.findall(text or "")
        gone = [False] * len(w)
        for a in range(len(w) - 19):
            window = tuple(w[a : a + 20])
            if window in seen:
                gone[a : a + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert got == want


def test_benchmark_hits_equal_a_scan(spark):
    rows = documents(4)
    text = dict(rows)
    long = text[90].split()
    items = [(1, " ".join(long[100:130])), (1, " ".join(long[100:130])), (2, "One!"), (3, None), (4, "..."), (5, " ".join(text[45].split()[:12]) + " never seen"), (30, " ".join(long[120:131]).upper())]
    report = decontaminate.report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in report.collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, t in rows:
        w, hit, found = word.findall(lower(t)), set(), set()
        for item, passage in items:
            p = word.findall(lower(passage))
            size = min(10, len(p))
            for a, b in itertools.product(range(len(w) - size + 1), range(len(p) - size + 1)) if p else ():
                if w[a : a + size] == p[b : b + size]:
                    hit.update(range(a, a + size))
                    found.add(str(item))
        assert got[i] == (len(w), len(hit), sorted(found)), i
    assert sum(n > 0 for _, n, _ in got.values()) >= 4


def test_summary_digest_is_of_the_kept_text(spark):
    kept = repeats.remove_repeats(spark.createDataFrame([(1, "a  b\nc")], SCHEMA)).select(F.sha2("kept", 256).alias("d")).first().d
    assert kept == hashlib.sha256(b"a b c").hexdigest()
