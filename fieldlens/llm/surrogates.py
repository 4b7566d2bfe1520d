"""Replace personal data and secrets in texts by surrogates of the same form.

Everything happens in Spark expressions, row by row and without a shuffle. A surrogate keeps the
form of what it replaces: digits become digits, letters become letters of the same script and
case, vowels stay vowels in names, and separators stay. Given names change within their gender,
payment card numbers keep a valid check digit, and address octets stay below 256.

A name is found behind a title, and from then on wherever its words stand in the same text: after
"Mr John Smith", "John" and "Smith" are replaced throughout, each by its own surrogate, so mentions of
one person still agree.

Surrogates are distinct by construction. Character by character, a value moves around the ring
of characters of its kind by a distance drawn from a secret key and the original characters
before it. Whoever holds the key can therefore undo each step from the left, so no two values of
a form share a surrogate, and the same value gets the same surrogate in every document. The
first step is never zero, so no value stands for itself. Values that begin alike keep alike
beginnings. :func:`collisions` checks a set of replacements for exceptions, such as a rare name that
is respelled into a common one.

A null text stays null, and texts without entities stay as they are.
"""

from __future__ import annotations

import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DIGITS = "0123456789"
#: Rings of letters: vowels and consonants apart, per case and script, so names stay speakable.
NAME_RINGS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
CODE_RINGS = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX_RINGS = ("0123456789abcdef", "ABCDEF")
UPPER_HEX_RINGS = ("0123456789ABCDEF",)

#: Common given names by gender, replaced within their list.
GIVEN_NAMES = (
    "James John Robert Michael David William Thomas Daniel Paul Mark Peter Hans Karl Pierre Jean Luis Carlos Antonio Miguel Ivan".split(),
    "Mary Anna Linda Susan Sarah Karen Laura Julia Emma Alice Helen Petra Ingrid Marie Claire Sophie Carmen Lucia Elena Olga".split(),
)


#: Setting of the session that holds the secret key.
KEY_SETTING = "spark.fieldlens.surrogateKey"


def session_key(spark: SparkSession) -> str:
    """The key that the session sets, else a new random one.

    With the same key, values keep their surrogates from run to run. Whoever knows it can tell the
    originals, so none is built in.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


class Entity(NamedTuple):
    """A kind of entity and its pattern."""

    kind: str
    pattern: str


#: What names a secret, in any case and also at the end of a longer name such as DB_PASSWORD.
_KEYWORD = r"(?i:password|passwd|secret|token|api_?key)\s?[=:]"
_IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]?\d)"
#: Numbers of their own, which a phone number before them must not run into.
_OWN_NUMBER = _IP + r"|(?<![\d.-])(?:\d{3}-\d{2,3}-\d{4}|(?:\d{4}[ -]){3}\d{4})(?!\d)"
#: After +1 and +7 come ten digits. Other countries' numbers vary in length, up to 15 digits in all.
_PHONE = (
    r"(?<![\w+])\+[17][ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{2}[ .-]?\d{2}(?![.-]?\d)"
    r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?(?!" + _OWN_NUMBER + r")\d{2,4}){1,4}(?!\d)(?<!" + r"\d[ .()-]{0,2}" * 15 + r"\d)"
    r"|\(\d{3}\) ?\d{3}-\d{4}|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])"
)
_TITLE = r"(?<=\b(?:Mr|Mrs|Ms|Dr|Mme|Herr|Frau|Señor|Señora|Monsieur|Madame)\.?[ ])"

#: In order of precedence where patterns overlap. No pattern holds a capturing group.
ENTITIES = (
    Entity("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    Entity("secret", r"(?<=" + _KEYWORD + r"\s?[\"']?)[^\s\"',;]{6,}"),
    Entity("secret", r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\b(?:ghp_|sk-|xox[bp]-)[A-Za-z0-9-]{16,}"),
    Entity("ip", _IP),
    Entity("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    Entity("card", r"(?<![\d-])(?:\d[ -]?){12,15}\d(?![\d-])"),
    Entity("phone", _PHONE),
    Entity("national id", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    Entity("name", _TITLE + r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+){0,2}"),
)
_NAME = r"\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+){0,2}"
#: A text without any of these holds no entity; checked first, since most texts are clean.
_HINT = r"[@\d]|" + _KEYWORD + r"|\b(?:Mr|Mrs|Ms|Dr|Mme|Herr|Frau|Señora?|Monsieur|Madame)\b"


def _distance(key: str, before: Column, most: Column) -> Column:
    """A number from 1 to ``most``, drawn from the key and what stands before."""
    drawn = F.conv(F.substr(F.sha2(F.concat(F.lit(key), before), 256), F.lit(1), F.lit(12)), 16, 10).cast("long")
    return drawn % most + 1


def _moved(key: str, character: Column, before: Column, rings: tuple[str, ...]) -> Column:
    """The character moved on its ring; one on no ring stays.

    Only the first character must move. Later ones may also complete the ring and stay.
    """
    out = F.when(F.lit(False), character)
    for ring in rings:
        place = F.instr(F.lit(ring), character)
        size = F.lit(len(ring)) - F.when(before == "", 1).otherwise(0)
        target = (place - 1 + _distance(key, before, size)) % len(ring) + 1
        out = out.when(place > 0, F.substr(F.lit(ring), target.cast("int"), F.lit(1)))
    return out.otherwise(character)


def _spelled(key: str, value: Column, rings: tuple[str, ...]) -> Column:
    """The value with each character moved on its ring."""
    places = F.sequence(F.lit(1), F.length(value))
    move = lambda place: _moved(key, F.substr(value, place, F.lit(1)), F.regexp_replace(F.substr(value, F.lit(1), place - 1), r"^[^\p{L}\d]+", ""), rings)
    return F.array_join(F.transform(places, move), "")


def _octets(key: str, value: Column) -> Column:
    """An IPv4 address with each octet moved among 0 to 255, or among 00 to 09 if written so."""
    parts = F.split(value, r"\.")

    def move(part: Column, place: Column) -> Column:
        zero = F.when(part.rlike(r"^0\d"), "0").otherwise("")
        size = F.when(zero == "0", 10).otherwise(256)
        distance = _distance(key, F.array_join(F.slice(parts, F.lit(1), place), "."), size - F.when(place == 0, 1).otherwise(0))
        return F.concat(zero, ((part.cast("int") + distance) % size).cast("string"))

    return F.array_join(F.transform(parts, move), ".")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of the digits before a check digit, modulo 10."""
    size = F.length(digits)

    def weighed(place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when((size - place) % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    return F.aggregate(F.transform(F.sequence(F.lit(1), size), weighed), F.lit(0), lambda total, part: total + part) % 10


def _card(key: str, value: Column) -> Column:
    """A card number whose check digit is right exactly if it was right before."""
    body, last = F.substr(value, F.lit(1), F.length(value) - 1), F.substr(value, F.length(value), F.lit(1)).cast("int")
    moved = _spelled(key, body, CODE_RINGS)
    plain = lambda text: F.regexp_replace(text, "[^0-9]", "")
    return F.concat(moved, ((last + _check_sum(plain(body)) - _check_sum(plain(moved)) + 10) % 10).cast("string"))


def _name(key: str, value: Column) -> Column:
    """A name, word by word: a known given name moves within its gender's list, others are respelled."""

    def replaced(word: Column) -> Column:
        out = F.when(F.lit(False), word)
        for names in GIVEN_NAMES:
            known = F.array(*map(F.lit, names))
            place = F.array_position(known, word)
            next_place = (place - 1 + _distance(key, F.lit(""), F.lit(len(names) - 1))) % len(names) + 1
            out = out.when(place > 0, F.element_at(known, next_place.cast("int")))
        return out.otherwise(_spelled(key, word, NAME_RINGS))

    return F.array_join(F.transform(F.split(value, " "), replaced), " ")


def surrogate(value: Column, key: str) -> Column:
    """The surrogate of one detected entity."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    by_kind = {entity.kind: entity.pattern for entity in ENTITIES}
    return (
        F.when(whole(by_kind["ip"]), _octets(key, value))
        .when(whole(r"(?:\d[ -]?){12,15}\d"), _card(key, value))
        .when(whole("[0-9a-f]{16,}"), _spelled(key, value, HEX_RINGS))
        .when(whole("[0-9A-F]{16,}"), _spelled(key, value, UPPER_HEX_RINGS))
        # Country codes of phone numbers and top-level domains of addresses stay.
        .when(value.startswith("+"), _kept_ends(key, value, r"(?<!.)\+\d{1,3}(?=[ .(-])"))
        .when(value.contains("@"), _kept_ends(key, value, r"\.[A-Za-z]+(?!.)"))
        .when(whole(_NAME), _name(key, value))
        .otherwise(_spelled(key, value, CODE_RINGS))
    )


def _kept_ends(key: str, value: Column, kept: str) -> Column:
    """The value respelled but for what the pattern finds at its start or end."""
    start, end = F.regexp_extract(value, f"^(?:{kept})", 0), F.regexp_extract(value, f"(?:{kept})$", 0)
    middle = F.substr(value, F.length(start) + 1, F.length(value) - F.length(start) - F.length(end))
    return F.concat(start, _spelled(key, middle, CODE_RINGS), end)


def _any_entity() -> str:
    return "|".join(f"(?:{entity.pattern})" for entity in ENTITIES)


def entities(text: Column) -> Column:
    """Every entity of the text in reading order."""
    found = F.regexp_extract_all(text, F.lit(_any_entity()), F.lit(0))
    return F.when(text.rlike(_HINT), found).otherwise(F.array().cast("array<string>"))


def replace_entities(documents: DataFrame, key: str, text: str = "text", report: str | None = None) -> DataFrame:
    """``documents`` with every entity in column ``text`` replaced by its surrogate.

    Pass the name of a new column as ``report`` to get the replacements as well, as an array of
    (original, surrogate).
    """
    found, pairs, pattern = "found entities of " + text, report or "replacements in " + text, "names in " + text
    first_found = documents.withColumn(found, entities(F.col(text)))
    # What to look for in texts that name somebody: any entity, or a word of a name found in them.
    named = F.filter(F.col(found), lambda value: value.rlike(f"^(?:{_NAME})$"))
    words = F.array_join(F.array_distinct(F.flatten(F.transform(named, lambda value: F.split(value, " ")))), "|")
    with_names = F.concat(F.lit(_any_entity() + r"|(?<![\p{L}\d])(?:"), words, F.lit(r")(?![\p{L}\d])"))
    looked_for = first_found.withColumn(pattern, F.when(F.size(named) > 0, with_names))
    has_names = F.col(pattern).isNotNull()
    all_found = F.when(has_names, F.regexp_extract_all(F.col(text), F.col(pattern), F.lit(0))).otherwise(F.col(found))
    with_found = looked_for.withColumn(found, all_found)
    swap = lambda value: F.struct(value.alias("original"), surrogate(value, key).alias("surrogate"))
    with_pairs = with_found.withColumn(pairs, F.transform(F.col(found), swap))
    # The text between entities, and after each piece but the last the surrogate that follows.
    between = F.when(has_names, F.split(F.col(text), F.col(pattern), -1)).otherwise(F.split(F.col(text), _any_entity(), -1))
    follow = F.concat(F.transform(F.col(pairs), lambda pair: pair["surrogate"]), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with(between, follow, lambda piece, new: F.concat(piece, new)), "")
    changed = F.when(F.size(found) > 0, replaced).otherwise(F.col(text))
    out = with_pairs.withColumn(text, changed).drop(found, pattern)
    return out if report else out.drop(pairs)


def collisions(replaced: DataFrame, report: str) -> DataFrame:
    """Surrogates that stand for more than one original; empty if distinctness was kept."""
    pairs = replaced.select(F.explode(report).alias("pair")).select("pair.*").distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("originals")).where("originals > 1")
