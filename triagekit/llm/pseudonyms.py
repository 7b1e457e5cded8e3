"""Format-preserving pseudonyms for personal numbers and dates in texts.

Found values are permuted by a keyed Feistel network inside their own format: an
address stays an address, a valid card number stays valid, separators stay in place.
Under one key, equal values get equal pseudonyms in every document, so records about
one person remain linked, and two card numbers, telephone numbers, network addresses
or ISO dates never share one.

| value | what is permuted |
|---|---|
| card and account numbers, 13 to 19 digits, also next to other numbers | all but the last digit, which keeps or breaks the checksum as before |
| telephone numbers, with or without separators | what follows the country code |
| social security numbers | all nine digits |
| IPv4 addresses | all four bytes |
| calendar dates from 1880 to 2126 | the day, a time after it stays; day-first is tried before month-first |
| e-mail addresses | have no fixed format: name and domain become keyed hashes |

Dates that no calendar has and numbers inside longer words stay.  NULL stays NULL.
Everything is DataFrame operations and no rows are moved.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1880-01-01"
# The permuted days are numbered in a square of this side, from FIRST_DAY on.
DAY_SIDE = 300

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_ADDRESS = rf"(?<![\w.])(?:{_BYTE}\.){{3}}{_BYTE}(?!\w|\.\d)"
_DAY = r"(?:\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})"
# A time may follow at once, as in 1990-03-14T10:00.
_DATE = rf"(?<![\w./-]){_DAY}(?:(?=[Tt]\d\d)|(?![\w-]|[./]\d))"
# Cards as they are printed, told from years and codes next to them by their first digits.
_CARD = (r"(?:(?:[4-6]\d|2[2-7]|35)\d\d(?:[ -]\d{4}){3}|3[47]\d\d[ -]\d{6}[ -]\d{5}|3[0689]\d\d[ -]\d{6}[ -]\d{4}"
         r"|\d{13,19})(?!\w)")
# One to three digits after four groups of four may belong to them or not: ``_account`` decides.
_TAIL = r"(?:(?<=\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4})[ -]\d{1,3}(?![\w/]|[ .-]\d))?"
_ACCOUNT = (rf"(?:(?<![\w.+-])|(?<=\d-))(?:{_CARD}{_TAIL}|(?!(?:19|20)\d\d(?:[ -]\d{{4}}){{4}}(?!\w))\d{{4}}(?:[ -]\d{{4}}){{3}}(?!\w){_TAIL}"
            rf"|(?<!-)\d(?:(?![ -]{_CARD})[ -]?\d){{12,18}}(?![ -]?\d|\w))")
_PHONE = (r"(?<![\w.+-])(?:(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|1?[2-9]\d\d[2-9]\d{6})(?!\w)")
_SOCIAL = r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])"
# Country codes, and those whose numbers all have nine or ten digits after them.  Where the
# length isn't known, digits in groups belong to the number until a card or a date follows.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?"
_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?"
_ABROAD = (rf"(?<![\w.+-])(?:\+(?:[17]|44|52|57|63|9[0-2])(?:[ .-]?\(0\))?(?:{_GAP}\d){{10}}(?!\w)"
           rf"|\+(?:27|3[1346]|4[018]|61|351|420)(?:[ .-]?\(0\))?(?:{_GAP}\d){{9}}(?!\w)"
           rf"|{_COUNTRY}(?:(?![ -](?:{_CARD}|{_DAY})){_GAP}\d){{6,12}}(?!\w))")
PERSONAL = "|".join((_EMAIL, _ADDRESS, _DATE, _SOCIAL, _ABROAD, _PHONE, _ACCOUNT))


def _keyed(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256)


def _feistel(key: Column, kind: str, left: Column, right: Column, sizes: tuple[Column, Column]) -> Column:
    """Permute pairs ``(left < sizes[0], right < sizes[1])``: each round adds a keyed
    hash of one half to the other."""

    def turn(state: Column, number: Column) -> Column:
        def shifted(own: str, other: str, size: Column) -> Column:
            mask = F.conv(F.substring(_keyed(key, F.lit(kind), number, state[other]), 1, 14), 16, 10).cast("long")
            return (state[own] + mask) % size

        even = number % 2 == 0
        return F.struct(F.when(even, shifted("left", "right", sizes[0])).otherwise(state["left"]).alias("left"),
                        F.when(even, state["right"]).otherwise(shifted("right", "left", sizes[1])).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _digits(key: Column, kind: str, digits: Column) -> Column:
    """Permute digit strings of equal length, up to 36 digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest))
    mixed = _feistel(key, kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes)
    return F.concat(F.lpad(mixed["left"].cast("string"), half, "0"), F.lpad(mixed["right"].cast("string"), rest, "0"))


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when it follows ``digits``."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(
        k % 2 == 1, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)))
    return (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, everything else in place."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)).alias("text"),
            (state["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), start, put, lambda state: state["text"])


def _account(key: Column, value: Column) -> Column:
    """A valid card number with a short number after it is permuted alone."""
    card = F.left(value, F.lit(19))
    first = F.regexp_replace(card, r"\D", "")
    alone = value.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]") & (
        F.right(first, F.lit(1)).cast("int") == _check_digit(F.left(first, F.lit(15))))
    number = F.when(alone, card).otherwise(value)
    return F.concat(_whole_account(key, number), F.substring(value, F.length(number) + 1, F.length(value)))


def _whole_account(key: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    off = F.right(digits, F.lit(1)).cast("int") - _check_digit(body) + 10
    mixed = _digits(key, "account", body)
    return _refill(value, F.concat(mixed, ((_check_digit(mixed) + off) % 10).cast("string")))


def _number(key: Column, value: Column, last: Column, kind: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return _refill(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - last),
                                   _digits(key, kind, F.right(digits, last))))


def _phone(key: Column, value: Column) -> Column:
    """The country code stays, so a number with and without it has one pseudonym."""
    own = F.regexp_replace(F.regexp_replace(value, rf"^{_COUNTRY}", ""), r"\D", "")
    return _number(key, value, F.when(value.startswith("+"), F.length(own)).otherwise(10), "phone")


def _address(key: Column, value: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda b: b.cast("long"))
    size = F.lit(1 << 16)
    mixed = _feistel(key, "address", part[0] * 256 + part[1], part[2] * 256 + part[3], (size, size))
    return F.concat_ws(".", *[x.cast("string") for half in ("left", "right")
                              for x in (F.shiftright(mixed[half], 8), mixed[half] % 256)])


def _date(key: Column, value: Column) -> Column:
    result = value
    short = value.rlike(r"(?:^|\D)\d(?:\D|$)")
    for layout, mark in (("M/d/yyyy", "/"), ("d/M/yyyy", "/"), ("d.M.yyyy", "."), ("yyyy-M-d", "-")):
        padded = layout.replace("M", "MM").replace("d", "dd")
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        mixed = _feistel(key, "date", F.floor(day / DAY_SIDE), day % DAY_SIDE, (F.lit(DAY_SIDE), F.lit(DAY_SIDE)))
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (mixed["left"] * DAY_SIDE + mixed["right"]).cast("int"))
        result = F.when(value.contains(mark) & day.between(0, DAY_SIDE * DAY_SIDE - 1),
                        F.when(short, F.date_format(moved, layout)).otherwise(F.date_format(moved, padded))).otherwise(result)
    return result


def _email(key: Column, value: Column) -> Column:
    name, domain = (_keyed(key, F.lit(kind), F.lower(part)) for kind, part in (
        ("name", value), ("domain", F.substring_index(value, "@", -1))))
    return F.concat(F.lit("u"), F.left(name, F.lit(12)), F.lit("@d"), F.left(domain, F.lit(8)), F.lit(".example"))


def pseudonym(key: Column, value: Column) -> Column:
    """The pseudonym of one value that ``PERSONAL`` has found."""
    return (F.when(value.contains("@"), _email(key, value))
            .when(value.rlike(rf"^(?:\d{{1,3}}\.){{3}}\d{{1,3}}$"), _address(key, value))
            .when(value.rlike(rf"^{_DAY}$"), _date(key, value))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _number(key, value, F.lit(9), "social"))
            .when(value.startswith("+") | value.rlike(rf"^(?:{_PHONE})$"), _phone(key, value))
            .otherwise(_account(key, value)))


def pseudonymize(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and the number of values found in ``n_found``.

    Whoever knows ``key`` can undo the pseudonyms.  It is looked up in a table of one row
    when the job runs, since a literal would be readable in query plans and logs.  Without a key, a random
    one is drawn: values are then linked in this result, but with no other one."""
    source = docs[text]
    own_key = docs.sparkSession.createDataFrame([(key or secrets.token_hex(32),)], "_pseudonym_key string")
    # Most texts hold neither digits nor addresses and are passed on after one look.
    possible = source.rlike("[0-9@]")
    found = F.when(possible, F.regexp_extract_all(source, F.lit(PERSONAL), F.lit(0)))
    pairs = F.zip_with(F.split(source, PERSONAL, -1), F.transform(found, lambda v: pseudonym(F.col("_pseudonym_key"), v)),
                       lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))))
    changed = F.when(F.size(found) > 0, F.array_join(pairs, "")).otherwise(source)
    kept = [c for c in docs.columns if c != "n_found"]
    return docs.withColumn("_pseudonym_key", own_key.scalar()).select(*[changed.alias(c) if c == text else docs[c] for c in kept],
                       F.when(possible, F.size(found)).otherwise(0).alias("n_found"))
