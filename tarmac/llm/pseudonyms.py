"""Replace personal data in texts by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format: one half of a
value shifts the other, in turns. So every value has one pseudonym, two
values never share one, and whoever holds the key could turn them back.
Equal values get equal pseudonyms in all documents and stay linked.

========  ===========================================================  ==========================
kind      what counts                                                  what stays as it is
========  ===========================================================  ==========================
account   13 to 19 digits with a right check digit, also in groups     grouping; the check digit is
          of four or like 3782 822463 10005                            right again
phone     a number with a country code, or like (123) 456-7890         signs between the digits
identity  like 123-45-6789                                             signs between the digits
date      a real day from 1700 to 2099, like 2013-05-30, 30.05.2013,   the way it is written
          30/05/2013 or, if only this is a day, 05/30/2013
address   four numbers from 0 to 255 with points between them          the points
mail      a mail address                                               its domain
secret    32 or more hexadecimal digits                                where digits and letters are;
                                                                       letters are a to f again
========  ===========================================================  ==========================

What looks alike but is not valid, such as the 31st of February or a number
with a wrong check digit, stays. A null text stays null and an empty one
empty. Very long texts and addresses are handled like all others, and each
repeated row gives a row. All steps are Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "secret": r"(?<!\w)[0-9A-Fa-f]{32,}+(?!\w)",
    "account": r"(?<!\w)(?:[0-9]{13,19}+|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
    "date": r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\1[0-9]{4})(?![\w/-])",
    "address": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\w)",
    "identity": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[.-])[0-9]{3}[ .-]?[0-9]{4}(?!\w)|(?<![\w+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?!\w)",
}
_ANY = "|".join(f"(?:{p})" for p in _KINDS.values())
ROUNDS = 8
#: The Gregorian calendar repeats after so many days, which are 27 times 5411.
_FIRST_DAY, _DAYS = "1700-01-01", (27, 5411)


def _shift(key: str, turn: Column, fixed: Column, place: Column) -> Column:
    """A number that depends on the key, the turn, the fixed half and the place."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), place.cast("string"), fixed.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute_characters(text: Column, key: str, letters: int = 26) -> Column:
    """Permute the texts of one shape: digits stay digits, letters stay letters of their case, the rest stays.

    ``letters`` is how many letters of the alphabet the texts are made of.
    """

    def kind(character: Column) -> tuple[Column, Column]:
        first = F.when(character.rlike("[0-9]"), 48).when(character.rlike("[A-Z]"), 65).when(character.rlike("[a-z]"), 97)
        return first, F.when(first == 48, 10).otherwise(letters)

    def moved(character: Column, by: Column) -> Column:
        code, (first, size) = F.ascii(character), kind(character)
        return F.when(first.isNull(), character).otherwise(F.char((first + F.pmod(code - first + F.pmod(by, size), size)).cast("long")))

    def single(character: Column) -> Column:
        """A character on its own has no other half, so its number is permuted instead."""
        first, _ = kind(character)
        number = (F.ascii(character) - first).cast("long")
        new = F.when(first == 48, permute_number(number, (2, 5), key)).otherwise(permute_number(number, (2, letters // 2), key))
        return F.when(first.isNull(), character).otherwise(F.char((first + new).cast("long")))

    def turned(state: Column, turn: Column) -> Column:
        half, even = F.floor(F.length(state) / 2).cast("int"), turn % 2 == 0
        left, right = F.substr(state, F.lit(1), half), F.substr(state, half + 1)
        fixed, moving = F.when(even, left).otherwise(right), F.when(even, right).otherwise(left)
        places = F.filter(F.sequence(F.lit(0), F.length(moving)), lambda k: k > 0)
        new = F.array_join(F.transform(places, lambda k: moved(F.substr(moving, k, F.lit(1)), _shift(key, turn, fixed, k))), "")
        return F.when(even, F.concat(left, new)).otherwise(F.concat(new, right))

    return F.when(F.length(text) == 1, single(text)).otherwise(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), text, turned))


def permute_number(number: Column, sizes: tuple[int, int], key: str) -> Column:
    """Permute the numbers from 0 to the product of the two sizes, less one."""
    first, second = sizes
    start = F.struct(F.floor(number / second).cast("long").alias("a"), (number % second).cast("long").alias("b"))

    def turned(state: Column, turn: Column) -> Column:
        a, b = state["a"], state["b"]
        even = turn % 2 == 0
        new_a = F.when(even, (a + _shift(key, turn, b, F.lit(0))) % first).otherwise(a)
        new_b = F.when(even, b).otherwise((b + _shift(key, turn, a, F.lit(0))) % second)
        return F.struct(new_a.cast("long").alias("a"), new_b.cast("long").alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned, lambda s: s["a"] * second + s["b"])


def _check_digit(digits: Column) -> Column:
    """The digit that completes a number under Luhn's rule."""
    places = F.sequence(F.lit(1), F.length(digits))
    worth = lambda k: F.substr(digits, k, F.lit(1)).cast("int") * F.when((F.length(digits) - k) % 2 == 0, 2).otherwise(1)
    total = F.aggregate(F.transform(places, worth), F.lit(0), lambda s, w: (s + F.when(w > 9, w - 9).otherwise(w)).cast("int"))
    return F.pmod(-total, F.lit(10))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _account(found: Column, key: str) -> Column:
    def renewed(digits: Column) -> Column:
        own = F.substr(digits, F.lit(1), F.length(digits) - 1)
        new = _let(permute_characters(own, key), lambda new: F.concat(new, _check_digit(new).cast("string")))
        return F.when(F.right(digits, F.lit(1)).cast("int") == _check_digit(own), new)

    sign = F.regexp_extract(found, "[ -]", 0)
    new = _let(_let(F.regexp_replace(found, "[ -]", ""), renewed), lambda new: F.when(new.isNull(), found).when(sign == "", new).otherwise(_grouped(new, sign)))
    return new


def _grouped(digits: Column, sign: Column) -> Column:
    groups = lambda *ends: F.concat_ws(" ", *(F.substring(digits, a + 1, b - a) for a, b in zip((0, *ends), ends)))
    return F.replace(F.when(F.length(digits) == 15, groups(4, 10, 15)).otherwise(groups(4, 8, 12, 16)), F.lit(" "), sign)


def _day(number: Column) -> Column:
    return F.date_add(F.lit(_FIRST_DAY).cast("date"), number.cast("int"))


def _date(found: Column, key: str) -> Column:
    day = F.coalesce(*(F.try_to_date(found, f) for f in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")))
    month_first = F.when(day.isNull(), F.try_to_date(found, "MM/dd/yyyy"))
    number = lambda day: F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
    known = lambda number: number.between(0, _DAYS[0] * _DAYS[1] - 1)
    written = lambda d: F.when(found.contains("-"), F.date_format(d, "yyyy-MM-dd")).when(
        found.contains("."), F.date_format(d, "dd.MM.yyyy")
    ).otherwise(F.date_format(d, "dd/MM/yyyy"))

    # Such dates stay apart from those with the day first by going on until the day is above 12 again.
    again = lambda n, _: F.when(F.dayofmonth(_day(n)) > 12, n).otherwise(permute_number(n, _DAYS, key))
    walked = lambda n: F.aggregate(F.sequence(F.lit(1), F.lit(60)), permute_number(n.cast("long"), _DAYS, key), again)
    return (
        F.when(known(number(day)), _let(_day(permute_number(number(day), _DAYS, key)), written))
        .when(known(number(month_first)), F.date_format(_day(walked(number(month_first))), "MM/dd/yyyy"))
        .otherwise(found)
    )


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    new = permute_number(number, (1 << 16, 1 << 16), key)
    written = lambda n: F.concat_ws(".", *(F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)))
    return F.when(F.array_max(parts) > 255, found).otherwise(_let(new, written))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; what is not valid comes back as it is."""
    kind = lambda name: found.rlike(f"^(?:{_KINDS[name]})$")
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    return (
        F.when(found.contains("@"), F.concat(permute_characters(name, key), F.lit("@"), domain))
        .when(kind("secret"), permute_characters(found, key, letters=6))
        .when(kind("account"), _account(found, key))
        .when(kind("date"), _date(found, key))
        .when(kind("address"), _address(found, key))
        .otherwise(permute_characters(found, key))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms for personal data, and ``found``, how many pieces there were."""
    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    rows = documents.select("doc_id", "text", found.alias("found"))
    between = F.split("text", _ANY, -1)
    new = F.transform("found", lambda f: pseudonym(f, key))
    text = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return rows.select("doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"), F.coalesce(F.size("found"), F.lit(0)).alias("found"))
