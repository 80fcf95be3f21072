"""Find passages of benchmark items in training documents through a positional index.

The index holds postings (term, document, position) of training words. Of each window of
an item's words only the rarest terms are looked up. Each posting, moved back by the
term's offset in the item, gives the place where the item would start; places where the
lists of a window's two rarest terms meet are compared word by word. Everything runs on
built-in functions.

Words are stretches of ASCII letters and digits and of all non-ASCII characters; A-Z are
lower-cased. NULL and empty texts have no words and no hits. An item of fewer words than a
window is one window; an item without words is never found. Repeated items count once per
item key; repeated documents are each reported. Empty tables give no matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.staging import staged
from statline.session import small_side

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: str) -> Column:
    """The words of a text column, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN), "")


def rarest_terms(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """For each item, the two rarest terms of every window with their offsets, the rarest first.

    ``items`` has ``item_id, same_item, item`` (words); ``docs`` has ``words``. Frequencies
    are counted over all documents. Adds ``pairs``, one pair of (offset, term) per window,
    and the item's length; the words themselves stay behind.
    """
    terms = items.select(F.explode("item").alias("term")).distinct()
    seen = docs.select(F.explode("words").alias("term")).join(small_side(terms), "term").groupBy("term").count()
    placed = items.select("item_id", "same_item", F.posexplode("item").alias("offset", "term"))
    ranked = placed.join(seen, "term", "left").groupBy("item_id", "same_item").agg(
        F.array_sort(F.collect_list(F.struct("offset", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("ranked"))
    length = F.least(F.size("ranked"), F.lit(window))
    by_count = lambda x: F.struct(x["count"].alias("count"), x["offset"].alias("offset"), x["term"].alias("term"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("ranked") - length + 1),
        lambda start: F.transform(F.slice(F.array_sort(F.transform(F.slice("ranked", start, length), by_count)), 1, 2), lambda x: F.struct(x["offset"].alias("offset"), x["term"].alias("term"))),
    )
    return ranked.select("item_id", "same_item", F.size("ranked").alias("n_item"), windows.alias("pairs"))


def matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Places where items, or parts of them, stand in documents.

    ``docs`` has ``doc_id, words`` and ``items`` ``item_id, item``. Result: ``doc_id,
    item_id, start`` (where the item's first word would be), ``same`` (words in place),
    ``hits`` (positions in the document inside exactly matching windows; empty for a
    match in proximity only).
    """
    # A key may have several texts; a digest tells them apart.
    items = staged(items.where(F.size("item") > 0).withColumn("same_item", F.sha2(F.array_join("item", " "), 256)).distinct(), "items")
    rarest = staged(rarest_terms(items, docs, window), "rarest")
    first, second = F.get("pair", F.lit(0)), F.element_at("pair", -1)
    lookups = rarest.select("item_id", "same_item", "n_item", F.explode(F.array_distinct("pairs")).alias("pair")).select(
        "item_id", "same_item", "n_item", first["offset"].alias("offset"), first["term"].alias("term"), second["offset"].alias("next_offset"), second["term"].alias("next_term"))
    postings = docs.select("doc_id", "words", F.posexplode("words").alias("position", "posted")).alias("p")
    start = F.col("position") - F.col("offset")
    # The second term's list, moved by its own offset, must hold the same place.
    meet = (F.col("posted") == F.col("term")) & (F.get("words", start + F.col("next_offset")) == F.col("next_term"))
    # The document's words from there on, cut where the document begins or ends.
    there = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n_item") + F.least(start, F.lit(0)))
    met = postings.join(small_side(lookups), meet).select("doc_id", "item_id", "same_item", start.alias("start"), there.alias("there"))
    # Many windows of an item can meet at one place, which is compared once.
    places = met.groupBy("doc_id", "item_id", "same_item", "start").agg(F.first("there").alias("there"))
    ahead = F.least("start", F.lit(0))
    in_place = F.transform("item", lambda word, i: F.coalesce(word == F.when(i + ahead >= 0, F.get("there", i + ahead)), F.lit(False)))
    places = places.join(items.select("same_item", "item").distinct(), "same_item").select("doc_id", "item_id", "item", "start", in_place.alias("equal"))
    length = F.least(F.size("item"), F.lit(window))
    full = F.filter(F.sequence(F.lit(0), F.size("item") - length), lambda i: F.forall(F.slice("equal", i + 1, length), lambda same: same))
    hits = F.array_distinct(F.flatten(F.transform(full, lambda i: F.sequence(F.col("start") + i, F.col("start") + i + length - 1))))
    return places.select("doc_id", "item_id", "start", F.size(F.filter("equal", lambda same: same)).alias("same"), hits.alias("hits"))


def hits(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Document positions inside exact benchmark windows: ``doc_id, item, hit``.

    ``docs`` has ``doc_id, text`` and ``items`` ``item_id, text``.
    """
    read = docs.select("doc_id", word_array("text").alias("words"))
    found = matches(read, items.select("item_id", word_array("text").alias("item")), window).where(F.size("hits") > 0)
    return found.select("doc_id", F.col("item_id").cast("string").alias("item"), F.explode("hits").alias("hit"))


def report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found.

    ``items`` of the result is the sorted array of item keys as text.
    """
    per_document = hits(docs, items, window).groupBy("doc_id").agg(F.count_distinct("hit").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    counted = docs.select("doc_id", F.size(word_array("text")).cast("long").alias("n_words"))
    return counted.join(per_document, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def report_documents(spark, folder: str) -> DataFrame:
    """How much of every document repeats ten-word passages of benchmark items."""
    found = report(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
