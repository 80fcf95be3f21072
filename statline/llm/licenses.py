"""Licence scans: identifier tags, notice phrases and licence expressions in texts.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a text. What
follows a tag is read as a licence expression: a shunting-yard parser orders its AND, OR
and WITH operators, and the expression is evaluated against a set of accepted licences.

NULL and empty texts have no words, places or labels, and the score 0. Places of one
phrase may overlap those of others and all count. Rows are scanned one by one, so
repeated rows get equal results and an empty table gives an empty result.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from statline.llm import words

# Notice phrases and their labels: words that stand next to each other, in lower case.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that name a licence without its usual phrase.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge": "mit",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
# Words of a tag that a licence expression follows.
TAG = "spdx license identifier"
# Licences whose texts may be kept, as identifiers in lower case.
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0", "isc", "unlicense"})

_TOKEN = re.compile(r"[ \t]*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_RANK = {"or": 1, "and": 2, "with": 3}


def parse_expression(text: str, at: int = 0) -> list[str]:
    """The longest licence expression that begins at place ``at`` of ``text``, in postfix order.

    WITH binds closest, then AND, then OR. Empty if there is none.
    """
    tokens, depth, operand = [], 0, True
    complete = 0
    while m := _TOKEN.match(text, at):
        token = m[1].lower()
        if operand:
            if token == "(":
                depth += 1
            elif token in _RANK or token == ")":
                break
            else:
                operand = False
        elif token == ")" and depth:
            depth -= 1
        elif token in _RANK:
            operand = True
        else:
            break
        tokens.append(token)
        at = m.end()
        if not operand and not depth:
            complete = len(tokens)
    output, waiting = [], []
    for token in tokens[:complete]:
        if token in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[token]:
                output.append(waiting.pop())
            waiting.append(token)
        elif token == "(":
            waiting.append(token)
        elif token == ")":
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            output.append(token.rstrip(".-"))
    return output + waiting[::-1]


def accepts(postfix: list[str], accepted: frozenset[str] = ACCEPTED) -> bool:
    """Whether the expression can be met with accepted licences; an exception (WITH) only adds rights."""
    values: list[bool] = []
    for token in postfix:
        if token in _RANK:
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[token])
        else:
            values.append(token in accepted)
    return bool(values) and values[-1]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _plain(text: str) -> str:
    """Lower-case A-Z, and each stretch between words as one space."""
    return " " + re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+", " ", re.sub("[A-Z]+", lambda m: m[0].lower(), text)).strip(" ") + " "


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple[int, int | None, int | None, str, str, float, str, bool | None]:
    """Places of the base phrases, the first and last, base labels, all labels, score, expressions and their acceptance."""
    plain = _plain(text)
    starts, base, labels, tags = [], set(), set(), 0
    seen = at = 0  # words that end before place ``at``
    for end, phrase in automaton.iter(plain):
        seen, at = seen + plain.count(" ", at, end), end
        if phrase in PHRASES:
            starts.append(seen - phrase.count(" ") - 1)
            base.add(PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tags += 1
    expressions = []
    if tags:
        expressions = [e for m in re.finditer(r"(?i)spdx[^a-z0-9]+license[^a-z0-9]+identifier[ \t]*[:=]?", text) if (e := parse_expression(text, m.end()))]
        labels |= {t for e in expressions for t in e if t not in _RANK}
    labels |= base
    score = 1.0 if expressions else 0.9 if base else 0.6 if labels else 0.0
    ok = all(accepts(e) for e in expressions) if expressions else None
    return len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, "; ".join(" ".join(e) for e in expressions), ok


FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, expressions string, accepted boolean"
_ARROW = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.string(), pa.bool_()]
# Every phrase and tag holds one of these; other texts need no closer look.
_HINTS = re.compile("(?i)licen|cc|granted|domain|rights|redistribution|attribution")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and the fields of the scan."""

    def rows(batches):
        automaton = _automaton()
        nothing = scan_text("", automaton)
        for b in words.slices(batches, text):
            count = np.diff(words.Words(b.column(text), words.ALPHANUMERIC).first)
            found = [scan_text(t, automaton) if t and _HINTS.search(t) else nothing for t in b.column(text).to_pylist()]
            columns = [pa.array(list(c), kind) for c, kind in zip(zip(*found), _ARROW)]
            yield pa.RecordBatch.from_arrays([b.column(key), pa.array(count.astype(np.int64)), *columns], names=[key, *(f.split()[0] for f in FIELDS.split(", "))])

    docs = docs.select(key, text)
    return docs.mapInArrow(rows, f"`{key}` {docs.schema[key].dataType.simpleString()}, {FIELDS}")


def scan_documents(spark, folder: str) -> DataFrame:
    """Licence notices and expressions of every document."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
