"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, addresses and dates are replaced by others of the same format.
A keyed Feistel network permutes each format's values, so equal values stay equal
in all documents, different ones stay different, and nobody without the key can
tell which value a pseudonym stands for. All steps are Column expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.limnos.pseudonym.key"
ROUNDS = 8

DIGITS = "0123456789"
HEX_DIGITS = "0123456789abcdef"
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
LATIN_CAPITALS = CAPITALS[:26]
#: Letters that keep their script in mail names; first and last code point.
SCRIPTS = ["".join(map(chr, range(ord(first), ord(last) + 1))) for first, last in ("αω", "ΑΡ", "ΣΩ", "ая", "АЯ", "את", "あん", "アン")]

MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
HEX_KEY = r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,128}+(?![\p{L}\p{N}])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
ADDRESS_6 = (
    r"(?<![\p{L}\p{N}:.])(?=[0-9A-Fa-f:]*::|(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f])"
    r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){1,7}+(?:::)?(?![\p{L}\p{N}:])"
)
IBAN = r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![\p{L}\p{N}])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d.-])[2-9]\d\d[.-]\d{3}[.-]\d{4}(?![\d-])"
DATE = r"(?<![\d.-])(?:(?:18|19|20|21)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:18|19|20|21)\d\d|\d\d/\d\d/(?:18|19|20|21)\d\d)(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
#: Everything that may be personal; validation follows.
CANDIDATE = "|".join([MAIL, HEX_KEY, IBAN, ADDRESS_6, ADDRESS, PHONE, DATE, CARD])

#: Days from 1800-01-01 to 2199-12-31, a whole calendar cycle, as a product of two numbers.
DATE_FACTORS = (189, 773)
#: Four in ten dates have a day up to 12, so as good as none is left after so many permutations.
REPEATS = 40


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _random_number(key: Column, *parts: Column) -> Column:
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *parts), 256), 1, 12), 16, 10).cast("long")


def _shift(text: Column, stream: Column, alphabets: list[str]) -> Column:
    """Move each character along its alphabet by the next number of a stream of hexadecimal digits."""

    def move(character: Column, position: Column) -> Column:
        step = F.conv(F.substr(stream, (position * 4) % 128 + 1, F.lit(4)), 16, 10).cast("int")
        moved = character
        for alphabet in alphabets:
            place = F.instr(F.lit(alphabet), character)
            moved = F.when(place > 0, F.substr(F.lit(alphabet), (place - 1 + step) % len(alphabet) + 1, F.lit(1))).otherwise(moved)
        return moved

    return F.array_join(F.transform(_characters(text), move), "")


def permute_text(text: Column, key: Column, kind: str, alphabets: list[str]) -> Column:
    """Keyed permutation of the texts that have the same layout.

    Each character of ``alphabets`` becomes one of the same alphabet; others stay.
    The halves of the text take turns: one is shifted by a hash of the other.
    """
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1, F.length(text)).alias("b"))

    def turn(halves: Column, number: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", key, F.lit(kind), number.cast("string"), halves["b"]), 512)
        return F.struct(halves["b"].alias("a"), _shift(halves["a"], stream, alphabets).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda halves: F.concat(halves["a"], halves["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, in order."""
    return F.array_join(
        F.transform(
            _characters(layout),
            lambda c, i: F.when(
                c.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(layout, F.lit(1), i + 1))), F.lit(1))
            ).otherwise(c),
        ),
        "",
    )


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number: each second digit from the right counts double, less 9 if over 9."""
    return F.aggregate(
        F.transform(
            _characters(F.reverse(digits)),
            lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
        ),
        F.lit(0),
        lambda total, digit: total + digit,
    )


def permute_card(card: Column, key: Column) -> Column:
    """A card number with the same first digit, length and layout and a right check digit; null if the sum is wrong."""
    digits = _digits(card)
    inner = permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card", [DIGITS])
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, _refill(card, F.concat(body, check.cast("string"))))


def permute_phone(phone: Column, key: Column) -> Column:
    """A phone number with the same country code and layout."""
    country = F.regexp_extract(phone, r"^\+(?:1|7|[2-689]\d|\d)", 0)
    rest = F.substr(phone, F.length(country) + 1, F.length(phone))
    return F.concat(country, _refill(rest, permute_text(_digits(rest), key, "phone", [DIGITS])))


def permute_address(address: Column, key: Column) -> Column:
    """Another IPv4 address; null if a part is over 255."""
    parts = F.transform(F.split(address, r"\."), lambda p: p.cast("int"))
    number = F.array_join(F.transform(parts, lambda p: F.lower(F.lpad(F.hex(p), 2, "0"))), "")
    mixed = permute_text(number, key, "address", [HEX_DIGITS])
    pieces = [F.conv(F.substring(mixed, i, 2), 16, 10) for i in (1, 3, 5, 7)]
    return F.when(F.array_max(parts) <= 255, F.concat_ws(".", *pieces))


def iban_remainder(iban: Column) -> Column:
    """Remainder by 97 of an account number without spaces, its first four characters put last and letters as 10 to 35."""
    moved = F.concat(F.substr(iban, F.lit(5), F.length(iban)), F.substr(iban, F.lit(1), F.lit(4)))

    def add(total: Column, character: Column) -> Column:
        value = F.instr(F.lit(DIGITS + LATIN_CAPITALS), character) - 1
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(_characters(moved), F.lit(0), add)


def permute_iban(iban: Column, key: Column) -> Column:
    """An account number of the same country and layout with right check digits; null if those of ``iban`` are wrong."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    country = F.substr(plain, F.lit(1), F.lit(2))
    account = permute_text(F.substr(plain, F.lit(5), F.length(plain)), key, "account", [DIGITS, LATIN_CAPITALS])
    check = F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    mixed = F.concat(country, check, account)
    spaced = F.rtrim(F.regexp_replace(mixed, "(.{4})", "$1 "))
    return F.when(iban_remainder(plain) == 1, F.when(iban.contains(" "), spaced).otherwise(mixed))


def permute_mail_name(name: Column, key: Column) -> Column:
    """A mail name with letters of the same scripts, in hexadecimal digits if it has letters of others."""
    alphabets = [DIGITS, LETTERS, CAPITALS, *SCRIPTS]
    other = F.translate(name, "".join(alphabets), "").rlike(r"[\p{L}\p{N}]")
    spelled = permute_text(F.lower(F.hex(F.encode(name, "UTF-8"))), key, "other mail", [HEX_DIGITS])
    return F.when(other, spelled).otherwise(permute_text(name, key, "mail", alphabets))


def permute_date(date: Column, key: Column) -> Column:
    """A date from 1800 to 2199 in the same format; null for a day that doesn't exist.

    With slashes the month comes first, unless only the other order gives a date. Dates of the
    latter kind are permuted again until they are of that kind, so that different dates stay different.
    """
    formats = ["yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"]
    first = F.lit("1800-01-01").cast("date")
    high, low = DATE_FACTORS

    def turn(pair: Column, number: Column) -> Column:
        a = (pair["a"] + _random_number(key, F.lit("date a"), number.cast("string"), pair["b"].cast("string"))) % high
        b = (pair["b"] + _random_number(key, F.lit("date b"), number.cast("string"), a.cast("string"))) % low
        return F.struct(a.alias("a"), b.alias("b"))

    def permuted(layout: str) -> Column:
        days = F.datediff(F.try_to_timestamp(date, F.lit(layout)).cast("date"), first).cast("long")

        def mix(days: Column) -> Column:
            start = F.struct(F.floor(days / low).alias("a"), (days % low).alias("b"))
            return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn, lambda p: p["a"] * low + p["b"])

        mixed = mix(days)
        if layout == "dd/MM/yyyy":
            readable = lambda days: F.dayofmonth(F.date_add(first, days.cast("int"))) <= 12
            mixed = F.aggregate(F.sequence(F.lit(1), F.lit(REPEATS)), mixed, lambda d, _: F.when(readable(d), mix(d)).otherwise(d))
        return F.when(days.isNotNull(), F.date_format(F.date_add(first, mixed.cast("int")), layout))

    return F.coalesce(*map(permuted, formats))


def permute_hex_key(value: Column, key: Column) -> Column:
    """Another hexadecimal key, in capitals if ``value`` has no small letters; case doesn't change what a key stands for."""
    mixed = permute_text(F.lower(value), key, "key", [HEX_DIGITS])
    return F.when(value.rlike("^[0-9]*[A-F][0-9A-F]*$"), F.upper(mixed)).otherwise(mixed)


def pseudonym(value: Column, key: Column) -> Column:
    """Pseudonym of a candidate; a value that isn't valid in its format stays as it is."""
    name = F.substring_index(value, "@", 1)
    return F.coalesce(
        F.when(value.contains("@"), F.concat(permute_mail_name(name, key), F.substr(value, F.length(name) + 1, F.length(value))))
        .when(value.rlike(f"^(?:{HEX_KEY})$"), permute_hex_key(value, key))
        .when(value.rlike(f"^(?:{IBAN})$"), permute_iban(value, key))
        .when(value.rlike(f"^(?:{ADDRESS_6})$"), permute_text(F.lower(value), key, "address 6", [HEX_DIGITS]))
        .when(value.rlike(f"^(?:{ADDRESS})$"), permute_address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), permute_date(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), permute_card(value, key))
        .otherwise(permute_phone(value, key)),
        value,
    )


def _rewrite(documents: DataFrame, key: str) -> DataFrame:
    """Each row of ``documents`` as ``row``, its new ``text`` and ``n_pseudonyms``."""
    secret = F.lit(key)
    text = F.col("text").cast("string")
    found = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.when(text.rlike("[0-9@]|::"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("found"),
    )
    changed = found.select("row", "found", F.transform("found", lambda v: pseudonym(v, secret)).alias("pseudonyms"))
    gaps = F.split(F.col("row.text").cast("string"), CANDIDATE, -1)
    parts = F.zip_with(gaps, "pseudonyms", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    rewritten = F.when(F.size("found") > 0, F.array_join(parts, "")).otherwise(F.col("row.text").cast("string"))
    differs = F.zip_with("found", "pseudonyms", lambda old, new: old != new)
    n_pseudonyms = F.coalesce(F.size(F.filter(differs, lambda d: d)), F.lit(0))
    return changed.select("row", rewritten.alias("text"), n_pseudonyms.alias("n_pseudonyms"))


def _columns(documents: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced, and ``n_pseudonyms``, which takes the place of a column of that name.

    Covered are payment cards and international account numbers with right check digits, phone
    numbers, IPv4 and IPv6 addresses, dates from 1800 to 2199, the names in mail addresses, and
    hexadecimal keys of 32 to 128 digits in either case. Numbers that fail their check, and all other text, stay
    as they are. Null texts stay null, and they and empty texts have no pseudonyms.
    """
    others = documents.drop("n_pseudonyms")
    return _rewrite(others, key).select(*_columns(others), "n_pseudonyms")


def session_key(spark: SparkSession) -> str:
    """Secret of the session, from ``spark.limnos.pseudonym.key``.

    Without one, the session draws a random secret and keeps it in that setting: pseudonyms then agree
    within the session only, and nobody can undo them later.
    """
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def replace_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with pseudonyms in ``text`` and the same columns."""
    return _rewrite(documents, session_key(documents.sparkSession)).select(*_columns(documents))


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of a corpus with its personal data replaced."""
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return pseudonymize(documents, session_key(spark))
