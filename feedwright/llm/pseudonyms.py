"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are permuted within their format by a keyed Feistel
network: both halves of a value are shifted in turn by a keyed hash of the
other.  So equal values get equal pseudonyms in all documents, different ones
different pseudonyms, and a card number, bank account, address or date stays a
valid one.  What looks like a card, an account or a date but fails its check is left alone.
Names in mail addresses and secrets, which have no such format, become keyed digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read

ROUNDS = 8
# What is looked for, tried in this order at each place of a text.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<=password=)\S++|\bAKIA[0-9A-Z]{16}\b|\b(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,64}\b",
    "account": r"\b(?=(?:[A-Z ]*\d){8})[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "long address": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6}"
                    r"|(?=[A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){2,7}:|(?=[A-Fa-f:]*\d)::(?:[0-9A-Fa-f]{1,4}:){0,6}[0-9A-Fa-f]{1,4})(?![\w:])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{2,4}|[ .-]\d)(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d]|[.-]\d)",
    "date": r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)|(?<![\d./])(?:\d{4}[./]\d\d?[./]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})(?![\d]|[./]\d)",
    "social security number": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d]|-\d)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
}
#: Any 400 years have as many days; a date moves within its own 400, counted from the year 200.
CYCLE = (189, 773)
#: The years 1 to 199 and 9800 to 9999 are left over and form a cycle of their own.
LAST_CYCLE = (93, 1567)
ALL_DAYS = 24 * CYCLE[0] * CYCLE[1] + LAST_CYCLE[0] * LAST_CYCLE[1]


def _bound(value: Column, then) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    # A function with a second parameter would get the place in the array for it.
    return F.get(F.transform(F.array(value), lambda v: then(v)), F.lit(0))


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str) -> Column:
    """Permute pairs of numbers below two sizes: a struct ``high, low``; different pairs stay different."""
    def shift(other: Column, size: Column, step: int) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(step), size, other), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), size)

    pair = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    for step in range(ROUNDS):
        if step % 2:
            pair = _bound(pair, lambda p, step=step: F.struct(
                F.pmod(p["high"] + shift(p["low"], high_size, step), high_size).alias("high"), p["low"].alias("low")))
        else:
            pair = _bound(pair, lambda p, step=step: F.struct(
                p["high"].alias("high"), F.pmod(p["low"] + shift(p["high"], low_size, step), low_size).alias("low")))
    return pair


def permuted_digits(digits: Column, key: str) -> Column:
    """Another number of as many digits, from 2 to 36."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), key)
    return _bound(pair, lambda p: F.concat(F.lpad(p["high"].cast("string"), half, "0"), F.lpad(p["low"].cast("string"), rest, "0")))


def _sum(digits: Column, doubled: int) -> Column:
    """Checksum of a card number; ``doubled`` is the parity, from the right, of the digits that count twice."""
    size = F.length(digits)
    value = lambda k: F.substring(digits, k, F.lit(1)).cast("int") * F.when((size - k) % 2 == doubled, 2).otherwise(1)
    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, k: total + F.floor(value(k) / 10).cast("int") + value(k) % 10)


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``; all other characters stay."""
    return _bound(digits, lambda new: F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), lambda k: F.when(
        F.substring(value, k, F.lit(1)).rlike("[0-9]"),
        F.substring(new, F.length(F.regexp_replace(F.substring(value, F.lit(1), k), "[^0-9]", "")), F.lit(1)))
        .otherwise(F.substring(value, k, F.lit(1)))), ""))


def permuted_day(day: Column, key: str) -> Column:
    """Another date from the years 1 to 9999; null for one outside them."""
    first, origin = F.lit("0001-01-01").cast("date"), F.lit("0200-01-01").cast("date")
    size = CYCLE[0] * CYCLE[1]
    number = F.pmod(F.datediff(day, origin), F.lit(ALL_DAYS))
    cycle = F.floor(number / size)
    high, low = (F.when(cycle < 24, F.lit(a)).otherwise(F.lit(b)) for a, b in zip(CYCLE, LAST_CYCLE))
    moved = _bound(feistel(F.floor((number - cycle * size) / low), (number - cycle * size) % low, high, low, key),
                   lambda p: F.date_add(first, F.pmod(cycle * size + p["high"] * low + p["low"] + F.datediff(origin, first), F.lit(ALL_DAYS)).cast("int")))
    return F.when(day.between(first, F.lit("9999-12-31").cast("date")), moved)


def account_rest(account: Column) -> Column:
    """Remainder by 97 of a bank account number without blanks, its first four characters last and letters as 10 to 35."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def permuted_account(value: Column, key: str) -> Column:
    """Another valid account of the same country and bank letters; null if ``value`` fails its check."""
    account = F.replace(value, F.lit(" "), F.lit(""))
    country, rest = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))
    new = _in_place(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key))
    whole = _bound(new, lambda n: F.concat(F.lpad((98 - account_rest(F.concat(country, F.lit("00"), n))).cast("string"), 2, "0"), n))
    return F.when(account_rest(account) == 1, _in_place(value, F.regexp_replace(whole, "[^0-9]", "")))


def permuted_long_address(value: Column, key: str) -> Column:
    """Another IPv6 address, written in full; each half is permuted by itself, so networks stay together."""
    groups = lambda part: F.transform(F.filter(F.split(F.coalesce(part, F.lit("")), ":"), lambda g: g != ""), lambda g: F.lpad(F.lower(g), 4, "0"))
    left, right = (groups(F.get(F.split(value, "::"), F.lit(k))) for k in (0, 1))
    digits = F.concat(F.array_join(left, ""), F.repeat(F.lit("0000"), 8 - F.size(left) - F.size(right)), F.array_join(right, ""))
    number = lambda all_digits, k: F.conv(F.substring(all_digits, 8 * k + 1, 8), 16, 10).cast("long")
    part = lambda n: F.lpad(F.lower(F.hex(n)), 8, "0")
    half = lambda d, k: _bound(feistel(number(d, k), number(d, k + 1), F.lit(1 << 32), F.lit(1 << 32), key),
                               lambda p: F.concat(part(p["high"]), part(p["low"])))
    return F.regexp_replace(_bound(digits, lambda d: F.concat(half(d, 0), half(d, 2))), "(.{4})(?=.)", "$1:")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if it is no valid card, account or date."""
    digits = F.regexp_replace(value, r"\D", "")
    body = _bound(permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key),
                  lambda b: F.concat(b, ((10 - _sum(b, 0) % 10) % 10).cast("string")))
    card = F.when(_sum(digits, 1) % 10 == 0, _in_place(value, body))
    # The country code stays.
    code = F.greatest(F.length(digits) - 10, F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?!\d)", 1)))
    phone = _in_place(value, F.concat(F.substring(digits, F.lit(1), code), permuted_digits(F.substring(digits, code + 1, F.length(digits)), key)))
    part = lambda k: F.get(F.split(value, r"\."), F.lit(k)).cast("long")
    address = _bound(feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key), lambda p: F.concat_ws(
        ".", F.floor(p["high"] / 256), p["high"] % 256, F.floor(p["low"] / 256), p["low"] % 256))
    # The day comes first, unless only the month can.
    number = lambda k: F.get(F.split(value, "[./-]"), F.lit(k))
    year_first, month_first = value.rlike(r"^\d{4}"), number(1).try_cast("int") > 12
    order = lambda year, month, day: F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    iso = (F.when(year_first, order(number(0), number(1), number(2))).when(month_first, order(number(2), number(0), number(1)))
           .otherwise(order(number(2), number(1), number(0))))
    mark = F.regexp_extract(value, "[./-]", 0)
    moved = _bound(permuted_day(iso.try_cast("date"), key).cast("string"), lambda d: F.when(d.isNull(), d).when(
        year_first, F.concat_ws("", F.substring(d, 1, 4), mark, F.substring(d, 6, 2), mark, F.substring(d, 9, 2)))
                   .when(month_first, F.concat_ws("", F.substring(d, 6, 2), mark, F.substring(d, 9, 2), mark, F.substring(d, 1, 4)))
                   .otherwise(F.concat_ws("", F.substring(d, 9, 2), mark, F.substring(d, 6, 2), mark, F.substring(d, 1, 4))))
    digest = F.sha2(F.concat_ws("|", F.lit(key), value), 256)
    return (F.when(value.contains("@"), F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@example.org")))
            .when(value.rlike(f"^{PATTERNS['account']}$"), permuted_account(value, key))
            .when(value.rlike(r"^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$"), permuted_long_address(value, key))
            .when(value.rlike(r"^(\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})$"), moved)
            .when(value.rlike(r"^\d+(\.\d+){3}$"), address)
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$"), _in_place(value, permuted_digits(digits, key)))
            .when(value.rlike(r"^(\+\d[\d ().-]{5,}$|\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}$)"), phone)
            .when(value.rlike(r"^\d[\d -]+$") & F.length(digits).between(13, 19), card)
            .otherwise(F.substring(digest, F.lit(1), F.least(F.length(value), F.lit(64)))))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, replaced``: every text with its personal data replaced, and how many values that were.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text
    stays null with 0 replaced; repeated rows give equal rows.
    """
    pattern = "|".join(PATTERNS.values())
    found = docs.select("doc_id", "text", F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda v: F.struct(
        v.alias("value"), pseudonym(v, key).alias("name"))).alias("found"))
    changed = F.array_join(F.flatten(F.transform(F.arrays_zip(F.split("text", pattern, -1).alias("piece"), "found"), lambda z: F.array(
        z["piece"], F.coalesce(z["found"]["name"], z["found"]["value"], F.lit(""))))), "")
    replaced = F.size(F.filter("found", lambda f: f["name"].isNotNull()))
    # Staged in an array, so that each pseudonym is computed once although it is used twice.
    return found.select("doc_id", F.when(F.size("found") > 0, changed).otherwise(F.col("text")).alias("text"),
                        F.when(F.col("text").isNull(), 0).otherwise(replaced).alias("replaced"))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with pseudonyms.  Pass a ``key`` that is kept secret wherever the result leaves its readers."""
    return pseudonymize(read(spark, data_dir, "documents", "doc_id", "text"), key)
