"""Replace personal data in texts by surrogates of the same kind and format.

Found are e-mail and network addresses (IPv4 and IPv6), phone, card, account and social-security numbers,
access keys, and names of people (known given names, and what follows them or a form of
address; further mentions of such a family name in the document count too). A keyed hash draws each surrogate, so the same value gets the same surrogate
in every document. Surrogates keep a value's length, punctuation, case and script; card
numbers keep a valid check digit, given names their gender. A surrogate that another value
has already, or that is a real value of the corpus, is drawn again, so distinct values
stay distinct. Everything runs on built-in functions.

NULL and empty texts, and texts without personal data, stay as they are. Repeated rows are
changed alike; all other columns are kept. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.names import AMBIGUOUS, GIVEN_NAMES
from statline.llm.staging import staged

# Forms of address that a family name follows.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "господин", "госпожа", "κύριος", "κυρία")

# Particles of family names, which alone are none.
PARTICLES = ("Al", "Am", "Da", "De", "Del", "Den", "Der", "Des", "Di", "Die", "Do", "Dos", "Du", "El", "La", "Las", "Le", "Les", "Los", "The", "Van", "Vom", "Von", "Zu", "Zum", "Zur")


def _any_of(words: set[str]) -> str:
    """A pattern of all ``words`` that looks at each letter once."""
    heads: dict[str, set[str]] = {}
    for word in words - {""}:
        heads.setdefault(word[0], set()).add(word[1:])
    rest = "|".join(head + _any_of(tails) for head, tails in sorted(heads.items()))
    return f"(?:{rest}){'?' * ('' in words)}" if rest else ""


_NAMES = {name for names in GIVEN_NAMES for name in names}
_GIVEN, _CLEAR, _UNCLEAR = _any_of(_NAMES), _any_of(_NAMES - AMBIGUOUS), _any_of(set(AMBIGUOUS))
# Names written in capitals only, as in forms and headlines.
_CAPITALS = _any_of({name.upper() for name in _NAMES - AMBIGUOUS})
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
# A capitalised word without the 's of a possessive.
_NAME = r"\p{Lu}\p{L}*(?:['’-](?!s(?!\p{L}))\p{L}+)*(?<=\p{Ll})"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_ALONE, _ENDS = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
# Kinds of personal data and their patterns; where two match, the first counts.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": rf"(?<![\p{{L}}\p{{N}}.]){_BYTE}(?:\.{_BYTE}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
    # Compressed forms count only in the ranges in use, as code has double colons too.
    "host": rf"{_ALONE}(?:(?:{_HEX}:){{7}}{_HEX}|(?=[23][0-9A-Fa-f]{{3}}:|[Ff][CDEcde][0-9A-Fa-f]{{2}}:)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    "secret": rf"{_ALONE}(?:[0-9a-f]{{32,64}}|[0-9A-F]{{32,64}}){_ENDS}",
    "key": r"(?<![A-Z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Z0-9])",
    "card": rf"{_ALONE}(?:\d{{13,19}}|\d{{4}}(?:-\d{{4}}){{3}}|\d{{4}}(?: \d{{4}}){{3}}|3[47]\d\d[ -]\d{{6}}[ -]\d{{5}}){_ENDS}",
    "phone": rf"(?:(?:\+\d{{1,3}}[ .-]?|(?<![\p{{L}}\p{{N}}+]))(?:\(\d{{2,4}}\)[ .-]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}"
    rf"|\+\d{{1,3}}(?:[ .()-]{{0,2}}\d){{6,12}}|(?<![\p{{L}}\p{{N}}+.,-])[2-9]\d{{9}}){_ENDS}",
    "number": rf"{_ALONE}\d{{3}}-\d{{2}}-\d{{4}}{_ENDS}",
    "account": rf"{_ALONE}[A-Z]{{2}}\d{{2}}(?:[A-Z0-9]{{4}}\d{{7}}[A-Z0-9]{{0,16}}| [A-Z0-9]{{4}}(?: \d{{4}}){{2,6}}(?: [A-Z0-9]{{1,4}})?){_ENDS}",
    "given": rf"{_ALONE}(?=\p{{Lu}})(?:{_CLEAR}{_ENDS}|{_UNCLEAR}(?= {_NAME})|(?=\p{{Lu}}{{2}}){_CAPITALS}(?= \p{{Lu}}{{2}}))",
    # Behind a form of address, a given name or both, perhaps with an initial.
    "family": rf"{_ALONE}(?=\p{{Lu}})(?<=[\p{{L}}.] )(?<={_TITLE} |(?:{_GIVEN}|{_TITLE} \p{{Lu}}\p{{L}}{{1,20}})(?: \p{{Lu}}\.)? ){_NAME}"
    rf"|{_ALONE}(?=\p{{Lu}}{{2}})(?<=\p{{Lu}}{{2}} )(?<={_CAPITALS} )\p{{Lu}}{{2,}}(?:['’-]\p{{Lu}}+)*{_ENDS}",
}
# No value begins inside a word; testing that first spares most places the rest.
_BEGIN = _ALONE + "(?:" + "|".join(f"(?:{p})" for p in KINDS.values())
PATTERN = _BEGIN + ")"

_DIGITS, _LATIN = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# Letters that stand for those of a value, by script.
_ALPHABETS = ((r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхэюя"), (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχω"), (r"\p{L}", _LATIN))


# Family names are drawn from vowels and consonants by turns, so that they can be spoken.
_VOWELS = "аеиоуэюяαεηιουωaeiou"


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1))


def kind_of(value: Column) -> Column:
    """The kind of a found value, judged by its own form."""
    kinds = F.lit("family")
    for kind, pattern in reversed((KINDS | {"given": f"{_GIVEN}|{_CAPITALS}"}).items()):
        if kind != "family":
            kinds = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)).otherwise(kinds)
    return kinds


def surrogate(secret: str, attempt: int) -> Column:
    """The surrogate that the key draws for the columns ``value`` and ``kind`` at this attempt."""
    value, kind = F.col("value"), F.col("kind")
    drawn = F.sha2(F.concat_ws("\0", F.lit(secret), kind, F.lit(attempt), value), 512)
    byte = lambda i: F.conv(F.substring(drawn, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
    places = F.sequence(F.lit(0), F.char_length(value) - 1)
    at = lambda i: F.substring(value, i + 1, F.lit(1))

    def like(i: Column, c: Column | None = None) -> Column:
        """A character of the same class, case and script as ``c``, or as that at this place."""
        c = out = at(i) if c is None else c
        for script, letters in reversed(_ALPHABETS):
            vowels = "".join(c for c in letters if c in _VOWELS)
            spoken = F.when(i % 2 == 1, _pick(vowels, byte(i))).otherwise(_pick("".join(c for c in letters if c not in vowels), byte(i)))
            lower = F.when(kind == "family", spoken).otherwise(_pick(letters, byte(i)))
            out = F.when(c.rlike(script), F.when(c == F.lower(c), lower).otherwise(F.upper(lower))).otherwise(out)
        return F.when(c.rlike("[0-9]"), _pick(_DIGITS, byte(i))).otherwise(out)

    kept = lambda pattern: F.char_length(F.regexp_extract(value, pattern, 0))
    alike = lambda start: F.array_join(F.transform(places, lambda i: F.when(i < start, at(i)).otherwise(like(i))), "")
    # The check digit makes the sum of all digits, every second one doubled, end in zero.
    digits = F.regexp_replace(alike(F.lit(1)), "[^0-9]", "")
    odd = F.char_length(digits) % 2
    doubled = F.transform(F.sequence(F.lit(0), F.char_length(digits) - 2), lambda i: (lambda d: F.when(i % 2 == odd, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))(F.substring(digits, i + 1, F.lit(1)).cast("int")))
    check = (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10
    card = F.concat(F.substring(alike(F.lit(1)), F.lit(1), F.char_length(value) - 1), check.cast("string"))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (byte(i) % 254 + 1).cast("string")), ".")
    # The range 2001:db8 is set aside for examples.
    host = F.array_join(F.array(F.lit("2001:db8"), *(F.substring(drawn, 4 * i + 1, 4) for i in range(6))), ":")
    hexadecimal = F.substring(drawn, F.lit(1), F.char_length(value))
    domain = F.concat(F.lit("@mail"), byte(F.lit(62)).cast("string"), F.lit(".example."), F.get(F.array(*map(F.lit, ("com", "org", "net"))), byte(F.lit(63)) % 3))
    local = F.array_join(F.transform(F.sequence(F.lit(0), kept("^[^@]*") - 1), like), "")
    # Short forms run out of surrogates; after a few attempts they get longer.
    more = F.transform(F.sequence(F.lit(1), F.lit(attempt - 2)), lambda i: like(i + F.char_length(value), F.right(value, F.lit(1)))) if attempt > 2 else F.array()
    same = (
        F.when(kind == "email", F.concat(local, F.array_join(more, ""), domain)).when(kind == "host", host).when(kind == "address", address)
        .when(kind == "secret", F.when(value == F.lower(value), hexadecimal).otherwise(F.upper(hexadecimal)))
        .when(kind == "card", card)
        .when(kind == "phone", alike(kept(r"^\+\d{1,3}(?=\D)"))).when(kind == "key", alike(F.lit(4))).when(kind == "account", alike(F.lit(2)))
        .otherwise(alike(F.lit(0)))
    )
    return F.when(kind.isin("family", "phone", "key", "account"), F.concat(same, F.array_join(more, ""))).otherwise(same)


def given_surrogates(secret: str) -> dict[str, str]:
    """Another name of its own list for each given name.

    A shift of the whole list, the same for all its names, keeps them distinct.
    """
    out = {}
    for names in GIVEN_NAMES:
        shift = int(hashlib.sha256(f"{secret}\0{names[0]}".encode()).hexdigest()[:4], 16) % (len(names) - 1) + 1
        others = names[shift:] + names[:shift]
        out.update(zip(names, others))
        out.update(zip((n.upper() for n in names), (n.upper() for n in others)))
    return out


def further_mentions(found: Column) -> Column:
    """A pattern of the names among the found values that the general one misses elsewhere; '' if there are none."""
    names = F.filter(F.array_distinct(found), lambda v: v.rlike(f"^{_NAME}$") & ~v.rlike(f"^{_CLEAR}$") & ~v.isin(*PARTICLES))
    # Longer names first, as one may begin with another.
    return F.array_join(F.array_sort(names, lambda a, b: F.char_length(b) - F.char_length(a)), "|")


def surrogates(values: DataFrame, secret: str) -> DataFrame:
    """A surrogate for every ``value``: distinct, and none of them a value itself."""
    values = staged(values.select("value").distinct().withColumn("kind", kind_of(F.col("value"))), "values")
    given = values.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(given_surrogates(secret))), "map<string,string>")).alias("value", "surrogate"))
    done = values.where("kind = 'given'").join(F.broadcast(given), "value").select("value", "kind", "surrogate")
    left, attempt = values.where("kind <> 'given'"), 0
    while True:
        drawn = staged(left.withColumn("surrogate", surrogate(secret, attempt)), "drawn")
        new = drawn.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti").join(done.select("surrogate"), "surrogate", "left_anti")
        first = new.groupBy("surrogate").agg(F.min("value").alias("value"))
        accepted = staged(first.join(drawn.select("value", "kind"), "value").select("value", "kind", "surrogate"), "accepted")
        done = done.union(accepted)
        left = staged(drawn.join(accepted, "value", "left_anti").select("value", "kind"), "left")
        attempt += 1
        if left.isEmpty():
            return done


def replace(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text``; all columns stay."""
    found, own, new = (f"{name}{'_' * max(map(len, docs.columns))}" for name in ("found", "own", "new"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    searched = docs.withColumn(found, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0)))
    searched = staged(searched.withColumn(own, F.when(F.size(found) > 0, F.sha2(text, 256))), "searched")
    # Equal texts are changed once.
    touched = searched.where(F.col(own).isNotNull()).groupBy(F.col(own).alias("same")).agg(F.first(text).alias("text"), F.first(found).alias("found"))
    touched = touched.withColumn("names", further_mentions(F.col("found")))
    pattern = F.when(F.col("names") == "", F.lit(PATTERN)).otherwise(F.concat(F.lit(_BEGIN + "|(?:"), "names", F.lit(f"){_ENDS})")))
    touched = staged(touched.withColumn("found", F.when(F.col("names") == "", F.col("found")).otherwise(F.regexp_extract_all("text", pattern, F.lit(0)))), "touched")
    mapping = surrogates(touched.select(F.explode("found").alias("value")), secret)
    placed = touched.select("same", F.posexplode("found").alias("place", "value")).join(mapping, "value")
    drawn = placed.groupBy("same").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("drawn"))
    between = F.split("text", pattern, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, "drawn", lambda part, new: F.array(part, F.coalesce(new["surrogate"], F.lit(""))))), "")
    changed = touched.join(drawn, "same").select("same", joined.alias(new))
    renewed = searched.where(F.col(own).isNotNull()).join(changed, F.col(own) == F.col("same")).withColumn(text, F.col(new))
    return searched.where(F.col(own).isNull()).select(*columns).union(renewed.select(*columns))


def replace_documents(spark, folder: str, secret: str = "replace this key") -> DataFrame:
    """Every document with its personal data replaced, and whether that changed it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.xxhash64("text").alias("before"))
    return replace(docs, secret).select("doc_id", "text", (F.xxhash64("text") != F.col("before")).alias("changed"))
