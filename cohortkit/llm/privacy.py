"""Format-preserving pseudonyms for personal data, as Spark expressions.

Every value is permuted inside its own format by a Feistel network: two halves take turns in being
shifted by a keyed digest of the other. The same value gets the same pseudonym in every document,
different values of one format never share one, and nothing can be undone without the key.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.expressions import bind

ROUNDS = 10
#: Days of one full Gregorian cycle of 400 years, 1800-01-01 to 2199-12-31, and its two factors.
CYCLE_START, CYCLE = "1800-01-01", (189, 773)

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([./-])\d{1,2}\1\d{4})(?![\d/-])"
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{4,5}))(?!\d)"
#: With a country code or a bracketed area code, or else three, three and four digits: any with the same dot or
#: hyphen between them, and with other marks those that can be North American numbers.
PHONE = (
    r"(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\d)|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|\+[2-9]\d{0,2}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|\+(?=(?:[ .-]?\d){8})[2-9]\d{0,2}[ .-]?\d(?:[ .-]\d{2,4}){2,4}(?!\d)"
    r"|(?<!\w)(?<!\d[.-])(?:1[ .-])?(?:\d{3}(?<mark>[.-])\d{3}\k<mark>|[2-9]\d{2}[ .-][2-9]\d{2}[ .-])\d{4}(?![.-]?\d)"
)
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
#: The country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: A hexadecimal secret behind its name, like ``token = "..."``.
SECRET = (
    r"""(?=[0-9A-Fa-f]{16})(?<=(?i:token|secret|password|key)["']{0,1}\s{0,2}[=:]\s{0,2}["']{0,1})[0-9A-Fa-f]{16,128}(?![0-9A-Za-z])"""
)
#: All of these start with a digit, a plus sign or a bracket. :data:`NUMBERS` looks for that first, so that most
#: characters of a text are passed over without trying each rule.
NUMBER_RULES = [ADDRESS, DATE, CARD, SOCIAL, PHONE]
NUMBERS = rf"{SECRET}|(?=[\d+(])(?:{'|'.join(NUMBER_RULES)})"


def secret_key() -> str:
    """The key of the environment variable ``PSEUDONYM_KEY``, else a fresh random one.

    With a fresh key nobody can undo pseudonyms, and they don't agree with those of other runs.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def _digest(key: str, *parts: Column) -> Column:
    """A keyed whole number below 2^60."""
    text = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(text, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str) -> Column:
    """A keyed permutation of all pairs (0..sizes[0]-1, 0..sizes[1]-1), as a struct ``l, r``."""

    def turn(s: Column, i: Column) -> Column:
        domain = F.concat_ws("x", *sizes)
        shifted_l = F.pmod(s["l"] + _digest(key, domain, i, s["r"]), sizes[0])
        shifted_r = F.pmod(s["r"] + _digest(key, domain, i, s["l"]), sizes[1])
        odd = i % 2 == 1
        return F.struct(F.when(odd, shifted_l).otherwise(s["l"]).alias("l"), F.when(odd, s["r"]).otherwise(shifted_r).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of all digit strings of the same length, 2 to 36 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    powers = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (half, size - half))
    halves = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), powers, key)
    return bind(halves, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), size - half, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; everything between them stays."""
    marks = F.split(text, "")

    def place(c: Column, i: Column) -> Column:
        return F.when(c.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), i + 1))), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(marks, place), "")


def luhn_sum(digits: Column) -> Column:
    """Weighted digit sum of a card number without its last digit, which makes it a multiple of 10.

    Digits are weighted 2, 1, 2, ... from the right; a product over 9 counts as its digit sum.
    """

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(text: Column, key: str) -> Column:
    """Another valid card number of the same length and grouping; an invalid number stays."""
    digits = _digits(text)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    check = lambda d: F.pmod(-luhn_sum(d), F.lit(10)).cast("string")
    renamed = bind(permute_digits(body, key), lambda d: _refill(text, F.concat(d, check(d))))
    return F.when(F.right(digits, F.lit(1)) == check(body), renamed).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    """The same layout and country code with other digits."""
    code = F.regexp_extract(text, rf"^1(?=[ .-])|{COUNTRY}", 0)
    rest = F.substr(text, F.length(code) + 1)
    return F.concat(code, bind(permute_digits(_digits(rest), key), lambda d: _refill(rest, d)))


def _social(text: Column, key: str) -> Column:
    """Another valid social security number: area 001 to 899 but 666, group from 01, serial from 0001."""
    area, group, serial = (F.get(F.split(text, "-"), F.lit(k)).cast("long") for k in range(3))
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = permute(place * 99 + group - 1, serial - 1, (F.lit(898 * 99), F.lit(9999)), key)

    def shown(s: Column) -> Column:
        area = F.floor(s["l"] / 99) + 1
        parts = [(area + F.when(area >= 666, 1).otherwise(0), 3), (s["l"] % 99 + 1, 2), (s["r"] + 1, 4)]
        return F.concat_ws("-", *[F.lpad(part.cast("string"), size, "0") for part, size in parts])

    return bind(pair, shown)


def _address(text: Column, key: str) -> Column:
    """Another IPv4 address; a text with a number over 255 stays."""
    part = lambda k: F.get(F.split(text, r"\."), F.lit(k)).cast("long")
    sizes = (F.lit(65536), F.lit(65536))
    pair = permute(part(0) * 256 + part(1), part(2) * 256 + part(3), sizes, key)
    shown = lambda n: F.concat_ws(".", F.floor(n / 256), n % 256)
    valid = F.greatest(*[part(k) for k in range(4)]) < 256
    return F.when(valid, bind(pair, lambda s: F.concat_ws(".", shown(s["l"]), shown(s["r"])))).otherwise(text)


def _date(text: Column, key: str) -> Column:
    """Another date in the same layout; what is no date of 1800 to 2199 stays.

    In a layout that starts with day or month, the day comes first unless only the other order
    gives a date.
    """
    mark = F.regexp_extract(text, r"\D", 0)
    parts = F.split(text, r"\D")
    number = lambda k: F.get(parts, F.lit(k)).cast("string")

    def renamed(order: tuple[int, int, int]) -> Column:
        read = F.try_to_date(F.concat_ws("-", *[F.lpad(number(k), 2, "0") if n else number(k) for n, k in enumerate(order)]), "yyyy-MM-dd")
        day = F.datediff(read, F.lit(CYCLE_START).cast("date"))
        pair = permute(F.floor(day / CYCLE[1]), day % CYCLE[1], (F.lit(CYCLE[0]), F.lit(CYCLE[1])), key)
        moved = bind(pair, lambda s: F.date_add(F.lit(CYCLE_START).cast("date"), (s["l"] * CYCLE[1] + s["r"]).cast("int")))
        units = ["yyyy", "MM", "dd"]
        first, second, third = (units[order.index(k)] for k in range(3))
        shown = lambda d: F.concat(
            F.date_format(d, first), mark, F.date_format(d, second), mark, F.date_format(d, third)
        )
        return F.when(day.between(0, CYCLE[0] * CYCLE[1] - 1), bind(moved, shown))

    return F.when(text.rlike(r"^\d{4}"), F.coalesce(renamed((0, 1, 2)), text)).otherwise(
        F.coalesce(renamed((2, 1, 0)), renamed((2, 0, 1)), text)
    )


def _email(text: Column, key: str) -> Column:
    """An address that can't exist, made from a keyed digest; letter case doesn't matter."""
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}|"), F.lower(text)), 256), 1, 16), F.lit("@mail.invalid"))


def _secret(text: Column, key: str) -> Column:
    """A keyed digest of the same length and letter case."""
    halves = [F.sha2(F.concat(F.lit(f"{key}|{k}|"), F.lower(text)), 256) for k in (1, 2)]
    made = F.substr(F.concat(*halves), F.lit(1), F.length(text))
    return F.when(text == F.upper(text), F.upper(made)).otherwise(made)


def _number(text: Column, key: str) -> Column:
    """The pseudonym of one match of :data:`NUMBERS`, or the match itself if it isn't valid."""
    return (
        F.when(text.rlike(f"^(?:{ADDRESS})$"), _address(text, key))
        .when(text.rlike(f"^(?:{DATE})$"), _date(text, key))
        .when(text.rlike(f"^(?:{SOCIAL})$"), _social(text, key))
        .when(text.rlike(f"^(?:{CARD})$"), _card(text, key))
        .when(text.rlike(r"^[0-9A-Fa-f]+$"), _secret(text, key))
        .otherwise(_phone(text, key))
    )


def replace_matches(text: Column, pattern: str, rename: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` renamed, in one pass over the pieces between."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    joined = F.zip_with(between, found, lambda x, m: F.concat(x, F.coalesce(rename(m), F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in every text by pseudonyms of the same format.

    Covers e-mail addresses, payment cards with a right check digit, IPv4 addresses, calendar
    dates, phone and social security numbers, and hexadecimal secrets behind their names. Numbers
    that fail their check stay, and so does every text without such data; null stays null. All
    other columns stay, and an empty table gives no rows. ``key`` must be kept secret and be the same in every run whose pseudonyms
    should agree.
    """
    text = F.col(text_col)
    mailed = F.when(text.contains("@"), replace_matches(text, EMAIL, lambda m: _email(m, key))).otherwise(text)
    return docs.withColumn(text_col, mailed).withColumn(
        text_col, replace_matches(text, NUMBERS, lambda m: _number(m, key))
    )
