"""Pseudonyms for personal data that keep the format of what they replace.

Numbers and dates are first validated (check digit, octet range, calendar), then permuted
by a keyed Feistel network over exactly the set of valid values: a card number becomes
another number with a right check digit, a date another date, an address another address.
The permutation depends on the key and the value alone, so one person's number gets the
same pseudonym in every document, however it is punctuated, and different numbers never
meet.  E-mail addresses and credentials have no numeric domain; they get keyed hashes of
the same shape.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARD = r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-]|(?<=[ -]\d\d)/\d)"
# Every start of a card number as printed, also within a longer run of digits.
CARD_WITHIN = r"(?<!\d)(?=(\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d))"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)|(?<![\d-])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?![\d-])"
# No country code starts with another one, so the digits alone tell where it ends.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)"
# Tried only where a run of address characters starts or the last value ended, so that long runs take linear time.
EMAIL = r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,126}"
CREDENTIAL = r"(?<=(?:token|secret|password|api.?key).{0,2}[=:].{0,2})(?=[A-Za-z_-]{0,40}\d)[A-Za-z0-9_-]{16,}"
ANY = "(?i)" + "|".join((EMAIL, ADDRESS, PHONE, SOCIAL, DATE, CARD, CREDENTIAL))

ROUNDS = 10
FIRST_DAY, DAY_RADICES = "1900-01-01", (17, 4297)  # 17 x 4297 days are the years 1900 to 2099


def _number(text: Column) -> Column:
    return text.cast("decimal(20,0)").cast("long")


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, domain: str) -> tuple[Column, Column]:
    """Permute the pairs (left, right) with left below ``left_size`` and right below ``right_size``.

    Each round adds a keyed hash of one half to the other, modulo that half's size, and
    swaps the halves; an even number of rounds leaves each half in its own place.
    """
    start = F.struct(left.alias("a"), right.alias("b"), left_size.cast("long").alias("a_size"), right_size.cast("long").alias("b_size"))

    def step(s: Column, i: Column) -> Column:
        noise = F.conv(F.substring(_keyed(f"{key}|{domain}", i, s["a_size"], s["b_size"], s["b"]), 1, 15), 16, 10).cast("long")
        mixed = F.pmod(s["a"] + F.pmod(noise, s["a_size"]), s["a_size"])
        return F.struct(s["b"].alias("a"), mixed.alias("b"), s["b_size"].alias("a_size"), s["a_size"].alias("b_size"))

    out = F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step)
    return out["a"], out["b"]


def permute_digits(digits: Column, key: str, domain: str) -> Column:
    """Another digit string of the same length, one to one, for 2 to 36 digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("decimal(20,0)").cast("long")
    a, b = feistel(_number(F.substring(digits, F.lit(1), half)), _number(F.substring(digits, half + 1, rest)), size(half), size(rest), key, domain)
    return F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), rest, "0"))


def luhn_sum(digits: Column) -> Column:
    """The check sum of a digit string whose last digit is the check digit."""
    doubled = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda s, x: s + x)


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    seen = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), "[^0-9]", ""))
    place = lambda i: F.when(F.substring(shape, i, F.lit(1)).rlike("[0-9]"), F.substring(digits, seen(i), F.lit(1))).otherwise(F.substring(shape, i, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), place), "")


def _card(hit: Column, key: str) -> Column:
    """A security code or another short number beside the card number stays as it is."""
    runs = F.concat(F.regexp_extract_all(hit, F.lit(CARD_WITHIN), F.lit(1)), F.array(hit))
    right = F.filter(runs, lambda run: F.pmod(luhn_sum(F.regexp_replace(run, "[^0-9]", "")), F.lit(10)) == 0)
    new = F.transform(F.slice(right, 1, 1), lambda run: F.replace(hit, run, _card_number(run, F.regexp_replace(run, "[^0-9]", ""), key)))
    return F.get(new, F.lit(0))


def _card_number(hit: Column, digits: Column, key: str) -> Column:
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(F.lit(10) - F.pmod(luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)), F.lit(10))
    return _fill(hit, F.concat(body, check.cast("string")))


def _phone(hit: Column, digits: Column, key: str) -> Column:
    country = F.when(hit.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
    number = F.substring(digits, F.length(country) + 1, F.length(digits))
    return F.when(F.length(number).between(6, 15), _fill(hit, F.concat(country, permute_digits(number, key, "phone"))))


def _address(hit: Column, key: str) -> Column:
    part = lambda i: F.split(hit, r"\.")[i].cast("int")
    a, b = feistel((part(0) * 256 + part(1)).cast("long"), (part(2) * 256 + part(3)).cast("long"), F.lit(65536), F.lit(65536), key, "address")
    octets = [F.floor(a / 256), a % 256, F.floor(b / 256), b % 256]
    return F.when(F.greatest(*[part(i) for i in range(4)]) < 256, F.concat_ws(".", *[o.cast("string") for o in octets]))


def _social(hit: Column, digits: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(digits, i, n).cast("long") for i, n in ((1, 3), (4, 2), (6, 4)))
    a, b = feistel(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key, "social")
    new_area = a + F.when(a >= 665, 2).otherwise(1)
    new = F.concat_ws("-", F.lpad(new_area.cast("string"), 3, "0"), F.lpad((F.floor(b / 9999) + 1).cast("string"), 2, "0"), F.lpad((b % 9999 + 1).cast("string"), 4, "0"))
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new)


def _date(hit: Column, key: str) -> Column:
    """Slashed dates are read month first unless that isn't a date."""
    out = F.lit(None).cast("string")
    for pattern in ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        shape = "^" + "".join(r"\d" if c.isalpha() else "[" + c + "]" for c in pattern) + "$"
        day = F.datediff(F.try_to_timestamp(F.when(hit.rlike(shape), hit), F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        slow, fast = (F.lit(n) for n in DAY_RADICES)
        a, b = feistel(F.floor(day / fast), day % fast, slow, fast, key, "date")
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (a * fast + b).cast("int")), pattern)
        out = F.when(day.between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1), new).otherwise(out)
    return out


def _email(hit: Column, key: str) -> Column:
    code = _keyed(f"{key}|email", F.lower(hit))
    return F.concat(F.lit("u"), F.substring(code, 1, 12), F.lit("@h"), F.substring(code, 13, 8), F.lit(".example"))


def _credential(hit: Column, key: str) -> Column:
    code = F.substring(F.repeat(_keyed(f"{key}|credential", hit), F.ceil(F.length(hit) / 64).cast("int")), F.lit(1), F.length(hit))
    return F.when(hit == F.upper(hit), F.upper(code)).otherwise(code)


def pseudonym(hit: Column, key: str) -> Column:
    """The pseudonym of one found value; the value itself if it fails its validation."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    whole = lambda pattern: hit.rlike(f"(?i)^(?:{pattern})$")
    return F.coalesce(
        F.when(hit.contains("@"), _email(hit, key))
        .when(whole(ADDRESS), _address(hit, key))
        .when(whole(PHONE), _phone(hit, digits, key))
        .when(whole(SOCIAL), _social(hit, digits, key))
        .when(whole(DATE), _date(hit, key))
        .when(whole(CARD), _card(hit, key))
        .when(F.length(hit) >= 16, _credential(hit, key)),
        hit,
    )


def pseudonymize(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace personal data in every text; returns (id, text, replaced).

    ``replaced`` counts the values that got a pseudonym.  A null text stays null with
    count 0, an empty one stays empty, and repeated rows are all returned.  Values that
    look like personal data but fail their validation stay as they are.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    rows = docs.select(F.col(id_column).alias(id_column), F.col(text_column).cast("string").alias("text"))
    # Every kind of value has a digit or an @, which most texts lack.
    marked = rows.withColumn("hits", F.when(text.rlike("[0-9@]"), found)).withColumn(
        "pairs", F.transform("hits", lambda h: F.struct(h.alias("old"), pseudonym(h, key).alias("new")))
    )
    gaps = F.split(text, ANY, -1)
    rebuilt = F.array_join(F.zip_with(gaps, "pairs", lambda gap, pair: F.concat(gap, F.coalesce(pair["new"], F.lit("")))), "")
    return marked.select(
        id_column,
        F.when(F.size("hits") > 0, rebuilt).otherwise(text).alias("text"),
        F.coalesce(F.size(F.filter("pairs", lambda p: p["old"] != p["new"])), F.lit(0)).alias("replaced"),
    )
