"""Keyed pseudonyms for personal data in texts, in the format of the original.

A Feistel network permutes each value within its own format: a card number
becomes another card number with a right check digit, a date another date, an
address another address. The same key turns equal values into equal
pseudonyms, so mentions of one person stay linked across documents, and
different values of a format never meet in one pseudonym.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

ROUNDS = 8

DIGITS = "0123456789"
HEX = "0123456789abcdef"
ALPHANUMERIC = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

# What a value looks like. Possessive and bounded repeats keep the search linear in very long words.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}"
DATE = r"(?<![\d.])(?:[12]\d{3}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2[12]\d{3})(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\d|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}"
         r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)")
# Cards in one piece or in the usual groups come before any other grouping, which ends where
# such a card, an address, a date or a phone number begins. Groups start with an issuer's digits.
_GROUPED = r"(?=[3-6]|2[2-7])\d{4}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)"
_WHOLE_CARD = rf"\d{{13,19}}(?!\d)|\d{{6}}[ -]\d{{13}}(?!\d)|{_GROUPED}"
_OTHER = r"\d{1,3}\.\d|\d{2,4}-\d\d-\d{2,4}(?![\d-])|\d{3}[ .-]\d{3}[ .-]\d{4}(?!\d)"
# Three more digits may belong to a card of 19 digits or be its security code: the check digit tells.
_LONG_CARD = rf"\d{{4}}(?:[ -]\d{{4}}){{3}}[ -](?!{_OTHER})\d{{3}}(?![\d/])"
CARD = (rf"(?<![\d+])(?:{_LONG_CARD}|{_WHOLE_CARD}"
        rf"|\d(?:[ -](?!{_WHOLE_CARD}|{_OTHER})\d|\d){{12,18}}(?!\d))")
ACCESS_KEY = r"\b(?=[0-9a-fA])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})\b"
# The look ahead spares most characters the search for each kind of number.
ANY_VALUE = f"{EMAIL}|(?=[0-9+(])(?:{'|'.join((DATE, ADDRESS, SOCIAL, PHONE, CARD))})|{ACCESS_KEY}"

# Days in 28 years, as a product of two factors near its square root.
DATE_SPAN, DATE_LOW = 10227, 487


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for a body that reads it many times."""
    return F.transform(F.array(value), body)[0]


def _round_key(key: Column, turn: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("\n", key, turn.cast("string"), other), 256)


def _number(digest: Column, place: Column) -> Column:
    """One of 31 numbers below 65,536 that a digest holds."""
    return F.conv(F.substr(digest, place % 31 * 2 + 1, F.lit(4)), 16, 10).cast("int")


def _shift(text: Column, digest: Column, alphabets: tuple[str, ...]) -> Column:
    """Move each character along its alphabet; other characters stay."""
    def moved(i: Column) -> Column:
        char = F.substr(text, i, F.lit(1))
        out = char
        for letters in alphabets:
            at = F.instr(F.lit(letters), char)
            out = F.when(at > 0, F.substr(F.lit(letters), (at - 1 + _number(digest, i)) % len(letters) + 1,
                                          F.lit(1))).otherwise(out)
        return out
    return F.when(F.length(text) == 0, "").otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), moved), ""))


def permute_text(text: Column, key: Column, alphabets: tuple[str, ...] = (DIGITS,)) -> Column:
    """Permute a string within its format: every character keeps its place and its alphabet."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1, F.length(text)).alias("b"))
    done = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda acc, turn: F.struct(
            F.when(turn % 2 == 1, _let(_round_key(key, turn, acc["b"]),
                                       lambda digest: _shift(acc["a"], digest, alphabets)))
            .otherwise(acc["a"]).alias("a"),
            F.when(turn % 2 == 0, _let(_round_key(key, turn, acc["a"]),
                                       lambda digest: _shift(acc["b"], digest, alphabets)))
            .otherwise(acc["b"]).alias("b")))
    return _let(done, lambda halves: F.concat(halves["a"], halves["b"]))


def permute_number(value: Column, high: int, low: int, key: Column) -> Column:
    """Permute the whole numbers from 0 to high * low - 1."""
    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))

    def turned(acc: Column, turn: Column) -> Column:
        draw = lambda other: F.conv(F.left(_round_key(key, turn, other.cast("string")), F.lit(12)), 16, 10).cast("long")
        return F.struct(
            F.when(turn % 2 == 1, (acc["a"] + draw(acc["b"])) % high).otherwise(acc["a"]).alias("a"),
            F.when(turn % 2 == 0, (acc["b"] + draw(acc["a"])) % low).otherwise(acc["b"]).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned)
    return _let(done, lambda parts: parts["a"] * low + parts["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refill(text: Column, digits: Column) -> Column:
    """Put other digits in the places of a text's digits."""
    def char(i: Column) -> Column:
        own = F.substr(text, i, F.lit(1))
        return F.when(own.between("0", "9"),
                      F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), i))), F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), char), "")


def _luhn_sum(digits: Column) -> Column:
    """Luhn's weighted sum of digits, the last of which counts once."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when((n - i) % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def card_pseudonym(text: Column, key: Column) -> Column:
    """Another card number with a right check digit; numbers with a wrong one stay."""
    def with_check(body: Column) -> Column:
        check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return F.concat(body, check.cast("string"))

    def changed(card: Column, digits: Column) -> Column:
        body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return F.when(_luhn_sum(digits) % 10 == 0, _let(_let(body, with_check), lambda new: _refill(card, new)))
    # Of 19 digits in groups of four, the first 16 may be the card.
    front = F.left(text, F.lit(19))
    short = text.rlike(f"^{_LONG_CARD}$") & (_luhn_sum(_digits(front)) % 10 == 0)
    return _let(F.when(short, front).otherwise(text), lambda card: F.concat(
        F.coalesce(_let(_digits(card), lambda digits: changed(card, digits)), card),
        F.substr(text, F.length(card) + 1, F.length(text))))


def address_pseudonym(text: Column, key: Column) -> Column:
    """Another IPv4 address; a text with a part over 255 stays."""
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    dotted = lambda new: F.concat_ws(
        ".", *(F.shiftright(new, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)))
    return F.when(F.forall(parts, lambda part: part < 256),
                  _let(permute_number(value, 65536, 65536, key), dotted)).otherwise(text)


def date_pseudonym(text: Column, key: Column) -> Column:
    """Another date of the same 28 years, written the same way.

    Years come first or last. With the year last, slashes mean that the month
    leads where that gives a date; otherwise the day leads. What is no date of
    the calendar stays.
    """
    epoch = F.lit("1904-01-01").cast("date")
    piece = lambda i, n: F.substr(text, F.lit(i), F.lit(n))
    mark = F.substr(F.regexp_replace(text, "[0-9]", ""), F.lit(1), F.lit(1))
    iso = lambda year, month, day: F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    year_first = iso(piece(1, 4), piece(6, 2), piece(9, 2))
    month_first = F.when(mark == "/", iso(piece(7, 4), piece(1, 2), piece(4, 2)))
    day_first = iso(piece(7, 4), piece(4, 2), piece(1, 2))
    lead = text.rlike(r"^\d{4}")
    days = F.datediff(F.when(lead, year_first).otherwise(F.coalesce(month_first, day_first)), epoch)
    span = F.floor(days / DATE_SPAN).cast("int")
    new = F.date_add(epoch, span * DATE_SPAN + permute_number(
        days - span * DATE_SPAN, DATE_SPAN // DATE_LOW, DATE_LOW, key).cast("int"))
    shown = lambda *parts: F.replace(F.date_format(new, "-".join(parts)), F.lit("-"), mark)
    out = F.when(lead, shown("yyyy", "MM", "dd")) \
        .when(month_first.isNotNull(), shown("MM", "dd", "yyyy")).otherwise(shown("dd", "MM", "yyyy"))
    return F.when(days.isNotNull(), out).otherwise(text)


def _pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; the first format that fits it decides."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .-]))?", 0)
    local = F.substring_index(value, "@", 1)
    return F.when(value.contains("@"), F.concat(
        permute_text(local, key, ALPHANUMERIC), F.substr(value, F.length(local) + 1, F.length(value)))) \
        .when(whole(DATE), date_pseudonym(value, key)) \
        .when(whole(ADDRESS), address_pseudonym(value, key)) \
        .when(whole(SOCIAL) | whole(PHONE), F.concat(country, permute_text(
            F.substr(value, F.length(country) + 1, F.length(value)), key))) \
        .when(whole(CARD), card_pseudonym(value, key)) \
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(
            F.substr(value, F.lit(5), F.length(value)), key, ALPHANUMERIC))) \
        .otherwise(permute_text(value, key, (HEX,)))


def pseudonymise(text: Column, secret: str) -> Column:
    """The text with every e-mail name, date, IPv4 address, phone, social security and
    card number and access key replaced by its pseudonym under the secret.

    Null stays null; a text without such values comes back as it is.
    """
    key = F.lit(secret)
    values = F.regexp_extract_all(text, F.lit(ANY_VALUE), 0)
    new = F.transform(values, lambda value: _pseudonym(value, key))
    joined = F.array_join(F.zip_with(F.split(text, ANY_VALUE, -1), new,
                                     lambda piece, value: F.concat(piece, F.coalesce(value, F.lit("")))), "")
    return F.when(text.rlike(ANY_VALUE), joined).otherwise(text)


def document_secret(spark: SparkSession) -> str:
    """The secret in the session setting carestar.pseudonym.secret, or one that only suits trials."""
    return spark.conf.get("carestar.pseudonym.secret", "a secret for trials")


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with its personal data under pseudonyms."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", pseudonymise(F.col("text"), document_secret(spark)).alias("text"))
