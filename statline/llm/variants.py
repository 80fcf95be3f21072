"""Group spelling variants: words that differ in one letter from a far more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
The letters of a word, taken as a binary vector with one place for each letter and each
repetition of it, then differ in at most two places: one after an insertion or deletion,
two after a replacement. The places are dealt into parts, and each vector is signed once
for every choice of parts left out, as many as can differ (partition and enumerate). Near
words have vectors that share a signature, so an equi-join on signatures finds all of them.
Signatures hold the number of letters too.

Only distinct vectors are joined; words with the same letters in another order follow
after it. Near words also agree in their first or their second half, which keeps apart
most of them, and the edit distance decides.

A NULL text has no words. Repeated rows count each time. An empty table gives an empty
result.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm import words
from statline.llm.staging import staged

U64 = np.uint64
LETTERS = "A-Za-zÀ-ÿ"
# Number of parts, by the number of places in which vectors may differ.
PARTS = {1: 4, 2: 7}
# Distinct words that a task counts before it sends them.
COUNTED = 300_000
# How many times as frequent a word's form must be.
RATIO = 10


def count_words(docs: DataFrame, length: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of all words of ``length`` letters or more that occur ``least`` times or more."""
    pattern = re.compile(f"[{LETTERS}]{{{length},}}")

    def rows(batches):
        counts: Counter = Counter()

        def flush():
            # Only A-Z change case.
            table = pa.record_batch([pa.array([w.encode().lower().decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return table

        for b in words.slices(batches):
            for text in b.column("text").to_pylist():
                counts.update(pattern.findall(text or ""))
            if len(counts) >= COUNTED:
                yield flush()
        yield flush()

    counted = docs.select("text").mapInArrow(rows, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def signatures(letters: list[str], differ: int) -> np.ndarray:
    """One row of signatures for each vector; vectors that differ in ``differ`` places share one."""
    sizes = np.array([len(x) for x in letters], np.int64)
    codes = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32).astype(U64)
    row = np.repeat(np.arange(len(letters)), sizes)
    # Equal letters stand together; the n-th of them is the n-th place of its letter.
    first = np.flatnonzero(np.concatenate(([True], (codes[1:] != codes[:-1]) | (row[1:] != row[:-1]))) if len(codes) else [])
    nth = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
    place = words.mix((codes << U64(32)) + nth.astype(U64))
    sums = np.zeros((len(letters), PARTS[differ]), U64)
    np.add.at(sums, (row, (place % U64(PARTS[differ])).astype(np.int64)), words.mix(place))
    total = sums.sum(axis=1)
    chosen = itertools.combinations(range(PARTS[differ]), differ)
    return np.stack([words.mix(total - sums[:, left].sum(axis=1) + U64(i)) for i, left in enumerate(map(list, chosen))], axis=1)


def _near_letters(vectors: DataFrame) -> DataFrame:
    """Pairs of letter vectors that may differ as near words do: ``few, many``, in order of size."""

    def signed(differ: int, larger: int) -> DataFrame:
        """Signatures with the size of the vector, or with that of the ``larger`` ones it meets."""

        def rows(batches):
            for b in batches:
                letters = b.column("letters").to_pylist()
                size = np.array([len(x) + larger for x in letters]).astype(U64)
                own = words.mix(signatures(letters, differ) ^ words.mix(size)[:, None])
                repeated = b.column("letters").take(pa.array(np.repeat(np.arange(len(letters)), own.shape[1])))
                yield pa.record_batch([pa.array(own.ravel().view(np.int64)), repeated], ["signature", "letters"])

        return vectors.mapInArrow(rows, "signature long, letters string")

    def meet(few: DataFrame, many: DataFrame, condition) -> DataFrame:
        pairs = few.withColumnRenamed("letters", "few").join(many.withColumnRenamed("letters", "many"), "signature")
        return pairs.where(condition & (F.levenshtein("few", "many", 2) >= 0)).select("few", "many")

    equal = signed(2, 0)
    replaced = meet(equal, equal, F.col("few") < F.col("many"))
    inserted = meet(signed(1, 1), signed(1, 0), F.char_length("few") < F.char_length("many"))
    return replaced.union(inserted).distinct()


def near_words(counted: DataFrame) -> DataFrame:
    """Every pair of near words, both ways: ``word, other``."""
    spelt = staged(counted.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")), "words")
    pairs = staged(_near_letters(spelt.select("letters").distinct()), "letter-pairs")

    def halves(word: str, size, letters: str):
        """Keys of both halves of a word, cut as in its near word of ``size`` letters."""
        half = F.floor(size / 2).cast("int")
        cut = F.array(F.struct(F.lit(0), F.left(word, half)), F.struct(F.lit(1), F.right(word, size - half)))
        return F.transform(cut, lambda x: F.xxhash64(x, size, letters))

    one = pairs.join(spelt, pairs.few == spelt.letters).select(F.explode(halves("word", F.char_length("few"), "many")).alias("key"), "word")
    size = F.char_length("word")
    other = spelt.select(F.explode(F.concat(halves("word", size, "letters"), halves("word", size - 1, "letters"))).alias("key"), F.col("word").alias("other"))
    near = staged(one.join(other, "key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other").distinct(), "near-words")
    return near.union(near.select("other", "word"))


def group(docs: DataFrame) -> DataFrame:
    """The form and the root of every word: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word (the first in code-point order, if several),
    if that is ``RATIO`` times as frequent as the word. Its root is where its chain of forms ends.
    """
    counted = staged(count_words(docs), "counted-words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(counted).join(counted.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.when(-F.col("best.n") >= F.col("n") * RATIO, F.col("best"))
    found = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("best"))
    found = staged(found.select("word", F.col("best.form").alias("form"), "n", "n_near", (-F.col("best.n")).alias("form_n")), "forms")
    # Counts grow by RATIO along a chain, which bounds its length; each pass doubles what is followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, RATIO))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
