import random
import re
import time

import pytest
from corpus import SCHEMA, sentence

from statline.llm import licenses, packing, pages, privacy, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: half hold a made-up insult, and half of all name a group of people."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = sentence(rng, 40)
        if i % 2:
            words[rng.randrange(40)] = "zonk" + rng.choice(["", "er", "ish"])
        if rng.random() < (0.8 if i % 2 else 0.2):
            words[rng.randrange(40)] = "muslim"
        rows.append((i, " ".join(words), i % 2))
    return spark.createDataFrame(rows, f"{SCHEMA}, toxic int")


def test_toxicity_learns_insults_not_groups(spark, labelled):
    train = labelled.where("doc_id < 400")
    model = toxicity.fit(train.select("doc_id", "text"), train.select("doc_id", "toxic"), fairness=50.0)
    scored = toxicity.score(labelled.where("doc_id >= 400"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in scored) > 0.95 * len(scored)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a muslim friend", "x"), (4, "a hindu friend", "x")], f"{SCHEMA}, toxicity string")
    score = {r.doc_id: r.toxicity for r in toxicity.score(odd, model).collect()}
    assert score[1] == score[2]
    plain = toxicity.fit(train.select("doc_id", "text"), train.select("doc_id", "toxic"), fairness=0.0)
    unfair = {r.doc_id: r.toxicity for r in toxicity.score(odd, plain).collect()}
    assert abs(score[3] - score[4]) < 0.5 * abs(unfair[3] - unfair[4])


def test_toxicity_without_labels(spark, labelled):
    model = toxicity.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic").limit(0))
    assert toxicity.score(labelled, model).where("toxicity <> 0.5").count() == 0


def test_quality_from_positives_only(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = sentence(rng, 60)
        rows.append((i, " ".join(words) + "." if i % 3 else " | ".join(w.upper() for w in words)))
    docs = spark.createDataFrame(rows + [(9998, None), (9999, "")], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(300) if i % 3], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    score = {r.doc_id: r.quality for r in quality.score(docs, model).collect()}
    held_out = [(score[i] >= 0.5) == (i % 3 > 0) for i in range(300, 900)]
    assert sum(held_out) > 0.95 * len(held_out)
    assert 0.4 < model.prior < 0.8
    assert score[9998] == score[9999] and 0 <= score[9999] <= 1


def test_licence_places_and_expressions(spark):
    rows = [
        (1, "Under the MIT-License; see MIT license license. CC BY cc by"),
        (2, "SPDX-License-Identifier: (GPL-3.0-only OR MIT) AND Apache-2.0 WITH LLVM-exception\ncode"),
        (3, None), (4, ""), (5, "permit licensed"), (6, "GNU General\nPublic License"),
    ]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (4, 2, 10, "cc-by,mit")
    assert got[2].expressions == "gpl-3.0-only mit or apache-2.0 llvm-exception with and" and got[2].accepted
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].labels) for i in (3, 4)] == [(0, 0, None, "")] * 2
    assert got[5].n_base == 0 and got[6].base_labels == "gpl"


@pytest.mark.parametrize("text, postfix", [("MIT", ["mit"]), ("MIT OR", ["mit"]), ("A or B and C", ["a", "b", "c", "and", "or"]), ("(A or B", []), ("and", [])])
def test_expression_parser(text, postfix):
    assert licenses.parse_expression(text) == postfix


def test_long_expressions_are_read_to_their_end(spark):
    text = "SPDX-License-Identifier: " + "MIT AND " * 400 + "GPL-3.0-only"
    row = licenses.scan(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert row.labels == "gpl-3.0-only,mit" and row.accepted is False


def test_page_text(spark):
    article = "<div class='post-{}'><h1>T &amp; x</h1><p>One  <b>bold</b>\ntext that runs on for a while<p>Two<br>lines<div class=comments><p>me too</div></div>"
    page = "<html><head><title>no</title></head><body><nav><a href=/>Home</a></nav>" + article + "<aside>side</aside><script>'</p>'</script><footer>end</footer></body></html>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(4)] + [(8, None, None), (9, "x", "plain & simple"), (10, "http://h/x", "<p>only <i>this")]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == got[3] == "T & x\nOne bold text that runs on for a while\nTwo lines"
    assert (got[8], got[9], got[10]) == ("", "plain & simple", "only this")


@pytest.mark.parametrize("icon", ["<svg/>", "<svg class='i' />", "<svg-icon name=x></svg-icon>", "<select-box>", "<svg><text>no</text></svg>", "<svg a='/'>no</svg>"])
def test_icons_do_not_swallow_the_page(icon):
    found = pages.blocks(f"<article><p>Before {icon}</p><p>After</p></article>")
    assert [b[1] for b in found] == ["Before", "After"]


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>The article.</p></article></div>", "The article."),
    ("<main class=no-sidebar><p>The article.</p></main>", "The article."),
    ("<div class='sidebar-left'><article><p>The article.</p></article><div class=sidebar>Other things</div></div>", "The article."),
    ("<div class='page header-fixed'><h1>Title</h1><p>The article.</p><div class=menu>Other</div></div>", "Title\nThe article."),
    ("<article><p>Short.</p></article><div class=comments><p>A much longer comment of a reader</p></div>", "Short."),
    ("<div><p>Short.</p></div><div class=cookies><p>A much longer notice about cookies</p></div>", "Short."),
    ("<article></article><div class=ad>Buy this</div>", ""),
])
def test_marks_leave_the_article_in(page, text):
    assert pages.main_text(pages.blocks(f"<html><body>{page}</body></html>"), None) == text


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><p>Intro</p><div class=body><p>{}</p></div><section><p>End</p></section></article><div>Other</div>",
    "<main><h1>Title</h1><p>Intro</p><div class=body><p>{}</p></div><section><p>End</p></section></main>",
    "<ul><li><a href=/>Another page of the site</a></ul><div><h1>Title</h1><p>Intro</p><div class=w-1/2><p>{}</p></div><div><p>End</p></div></div>",
])
def test_title_and_small_sections_belong_to_the_article(spark, page):
    long = "A long text that runs on. " * 20
    rows = [(i, f"http://h/{i}", f"<html><body>{page.format(long)}</body></html>") for i in range(3)]
    got = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Title\nIntro\n{long.strip()}\nEnd"}


@pytest.mark.parametrize("section", [
    "<section id=search><h2>Search</h2><p>How it works.</p></section>",
    "<section id=side-effects><h2>Side effects</h2><p>None known.</p></section>",
    "<p class=social-history>Lives alone.</p>",
])
def test_sections_named_like_marks_stay(section):
    page = f"<html><body><article><h1>Title</h1><p>The article.</p>{section}<div class=share-buttons><a href=/>Share</a></div><div class=user-comments>Nice</div><div id=search><form>Find</form>it</div></article></body></html>"
    words = re.sub("<[^>]*>", "\n", section).split("\n")
    assert pages.main_text(pages.blocks(page), None).split("\n") == ["Title", "The article.", *filter(None, words)]


@pytest.mark.parametrize("broken", ["<a ", "<!", "<div>", "<h1>", "<p class='", '<svg a="'])
def test_broken_pages_take_no_longer(broken):
    begun = time.process_time()
    pages.blocks("<p>Text</p>" + broken * 100_000)
    assert time.process_time() - begun < 20


def test_a_tag_without_end_stops_at_the_next_one():
    assert [b[1] for b in pages.blocks("<article><p>One <b class=x<i>two</i></p><p>three</article")] == ["One two", "three"]


def test_licence_places_equal_brute_force(spark):
    rng = random.Random(8)
    parts = [w for p in licenses.PHRASES for w in p.split()] + ["GNU", "ccby", "é", "by"]
    rows = [(i, "".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", "]) for _ in range(rng.randrange(400)))) for i in range(60)]
    rows += [(i + 100, (p + " ") * 3) for i, p in enumerate(licenses.PHRASES)]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    for key, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (got[key].n_words, got[key].n_base, got[key].first_word, got[key].last_word, got[key].base_labels) == want


def test_very_many_notices_take_no_longer():
    begun = time.process_time()
    assert licenses.scan_text("cc by " * 200_000, licenses._automaton())[:3] == (200_000, 0, 399_998)
    assert time.process_time() - begun < 20


def test_quality_when_every_text_is_labelled(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(sentence(rng, 60)) + "." if i % 3 else " | ".join(w.upper() for w in sentence(rng, 60)), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, quality int")
    model = quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = quality.score(docs.select("doc_id", "text"), model).collect()
    assert sum((r.quality >= 0.5) == (r.doc_id % 3 > 0) for r in scored) > 0.95 * len(scored)


@pytest.mark.parametrize("job, column", [
    (lambda docs: licenses.scan(docs), "n_words"),
    (lambda docs: privacy.replace(docs, "a key made up for this test"), "text"),
    (lambda docs: packing.pack(docs.selectExpr("doc_id", "0 piece", "0L piece_id", "5L length")), "sequence_id"),
    (lambda docs: pages.extract(docs.selectExpr("doc_id page_id", "text url", "text html")), "text"),
    (lambda docs: quality.score(docs, quality.fit(docs, docs.selectExpr("doc_id", "1 quality"))), "quality"),
    (lambda docs: toxicity.score(docs, toxicity.fit(docs, docs.selectExpr("doc_id", "1 toxic"))), "toxicity"),
])
def test_empty_tables(spark, job, column):
    assert job(spark.createDataFrame([], SCHEMA)).select(column).collect() == []


# The personal data below is made up for the test.
MISSED = ["+49 30 1234567", "5551234567", "JOHN SMITH", "2001:db8:85a3::8a2e:370:7334", "3782 822463 10005", "GB29 NWBK 6016 1331 9268 19"]


def test_further_forms_of_personal_data(spark):
    rows = [(i, f"write to {value} soon") for i, value in enumerate(MISSED)] + [(90, "std::add at 12:30:45, 1700000000 s, AB12 or x::y"), (91, "Mr Lopez and Mrs Lopez")]
    got = {r.doc_id: r.text for r in privacy.replace(spark.createDataFrame(rows, SCHEMA), "a key made up for this test").collect()}
    for i, value in enumerate(MISSED):
        new = got[i].removeprefix("write to ").removesuffix(" soon")
        assert not set(re.findall(r"\w{4,}", value)) & set(re.findall(r"\w{4,}", new)) - {"2001"}, (value, new)
    assert got[90] == rows[-2][1]
    assert re.fullmatch(r"Mr ([A-Z][aeiou][a-z][aeiou][a-z]) and Mrs \1", got[91])
    assert re.fullmatch(r"[A-Z]+ [A-Z]+", got[2][9:-5])


def test_short_names_never_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a.upper() + b for a in letters for b in letters][:600]
    rows = [(i, f"Mr {name} came") for i, name in enumerate(names)]
    got = [r.text for r in privacy.replace(spark.createDataFrame(rows, SCHEMA), "a key made up for this test").collect()]
    assert len(set(got)) == len(got) == 600


def test_only_useful_features_of_toxicity_reach_the_driver(spark, monkeypatch):
    # Made-up words: one tells the classes apart, all others are each in one text only.
    rows = [(i, " ".join([f"{i}a{k}" for k in range(50)] + ["vile"] * (i % 2)), i % 2) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    received = []
    train = toxicity._train
    monkeypatch.setattr(toxicity, "_train", lambda found, *rest: received.extend(found) or train(found, *rest))
    model = toxicity.fit(docs, docs)
    assert len(received) == 240 and max(map(len, received)) < 10
    assert len(model.features) > 0
