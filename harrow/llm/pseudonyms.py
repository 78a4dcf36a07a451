r"""Format-preserving pseudonyms for personal data, in SQL expressions only.

Found by their layout, then checked:

* payment card numbers, in one run or the usual groups (check digit);
* telephone numbers with ``+`` or ``00`` and a country code, with a leading 0,
  or in groups as in North America and Spain (number of digits);
* IPv4 addresses (each part at most 255);
* dates in figures, also before a time (on the calendar, 1900 to mid-2079, or
  this century when the year has two digits);
* e-mail addresses;
* credentials after a label, such as ``token = ...`` or ``"password": "..."``.

A figure written exactly like one of these counts as one.  Not found: dates
with the month's name or without separators, local telephone numbers in one run
without a leading 0, IPv6 addresses, names, postal addresses, credentials
without a label, and unquoted ones that are one short word without digits.

Numbers and dates go through a keyed Feistel network over their own range: a
permutation, so two different numbers never get the same pseudonym, equal ones
always do, in every document, and the result has the same format (a card
number again has a right check digit; a telephone number keeps its country
code).  Letters of e-mail names and credentials are replaced by a keyed hash
of the same length instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
NOT_INSIDE = r"(?<![\p{L}\p{N}])"
NOT_BEFORE = r"(?![\p{L}\p{N}])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
# What follows a label is a credential if it has a digit or 16 characters; after a password's label, anything in quotes is.
PASSWORD = r"(?:passw(?:or)?d|pwd|secret|passwort|kennwort|mot de passe|contraseña)"
SIGN = r"""["']?\s{0,2}[=:]\s{0,2}"""
LABEL = rf"""(?i:{PASSWORD}|token|key){SIGN}["']?"""
VALUE = r"""[^\s"'<>,;()\[\]{}]"""
CREDENTIAL = (
    rf"""(?=[TtSsPpKkMmCc])(?:(?i:{PASSWORD}){SIGN}(?:"[^"\n]{{4,}}(?=")|'[^'\n]{{4,}}(?='))"""
    rf"|{LABEL}(?!https?:)(?={VALUE}*\p{{L}}|\d+(?!{VALUE}))(?={VALUE}*\d|{VALUE}{{16}}){VALUE}{{4,}}(?<![.:?]))"
)
DATE = (
    r"(?:\d{4}(?<a>[-./])\d{1,2}\k<a>\d{1,2}|\d{1,2}(?<b>[-/]|\. ?)\d{1,2}\k<b>\d{4}"
    r"|(?:\d\d(?<c>[-.])\d\d\k<c>|\d{1,2}/\d{1,2}/)\d\d(?![-./]\d))"
)
BYTE = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
ADDRESS = rf"(?!0\d(?:\.\d\d){{4}}(?!\d)){BYTE}(?:\.{BYTE}){{3}}"  # five pairs of digits are a telephone number
GAP = "[ \u00a0\u202f.-]"  # the no-break spaces are usual in French
DIGIT = rf"\)?(?: ?[-/] ?|{GAP})?\(?\d"
PHONE = (
    # Countries with numbers of one length come first, so a figure after the number stays out of it.
    rf"(?:\+(?:1(?:{DIGIT}){{10}}|3[34](?: ?\(0\))?(?:{DIGIT}){{9}}|[1-9](?:{DIGIT}){{6,14}}){NOT_BEFORE}|00{GAP}?[1-9](?:{DIGIT}){{8,12}}"
    rf"|0[1-9](?:{GAP}?\d\d){{4}}{NOT_BEFORE}|\(?0[1-9](?:{DIGIT}){{7,10}}"
    rf"|(?:\(\d{{3}}\){GAP}?|\d{{3}}\)?{GAP})\d{{3}}{GAP}\d{{4}}"
    rf"|[6-9](?:\d\d{GAP}\d{{3}}{GAP}\d{{3}}|(?:\d\d{GAP}\d\d|\d{GAP}\d{{3}})(?:{GAP}\d\d){{2}}))"
)
FOURS = rf"\d{{4}}(?:{GAP}\d{{4}}){{3}}"
CARD = (
    rf"(?:{FOURS}{GAP}\d{{2,3}}(?!{GAP}?\d)|\d{{4}}{GAP}\d{{4}}{GAP}\d{{4}}{GAP}\d{{1,7}}|\d{{4}}{GAP}\d{{6}}{GAP}\d{{4,5}}"
    rf"|\d{{4}}{GAP}\d{{4}}{GAP}\d{{5}}|\d{{6}}{GAP}\d{{10,13}}|\d{{8}}{GAP}\d{{8}}|\d{{13,19}})"
)
FOUND = (
    f"{EMAIL}{NOT_BEFORE}|{CREDENTIAL}"
    f"|(?=[+(\\d]){NOT_INSIDE}(?:{DATE}(?:{NOT_BEFORE}|(?=T\\d))|(?:{ADDRESS}|{PHONE}|{CARD}){NOT_BEFORE})"
)
# Digits of a telephone number up to the end of its country code.
COUNTRY = r"^(?:00)?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def keyed(key: str, *parts: Column) -> Column:
    """A keyed hash of the parts, as 64 hexadecimal digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Permute pairs (left < left_size, right < right_size); returns a struct of both."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def step(pair: Column, i: Column) -> Column:
        size = F.when(i % 2 == 1, left_size).otherwise(right_size).cast("long")
        drawn = F.conv(F.substring(keyed(key, F.lit(kind), left_size, right_size, i, pair["b"]), 1, 15), 16, 10)
        return F.struct(pair["b"].alias("a"), F.pmod(pair["a"] + drawn.cast("long"), size).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length (2 to 36 digits), one for one."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda m: F.rpad(F.lit("1"), m + 1, "0").cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half),
                   power(half), power(n - half), key, kind)
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), n - half, "0"))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (and reduced below 10)."""
    turned = F.split(F.reverse(digits), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    return F.aggregate(F.transform(turned, value), F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0)))


def with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order; everything else keeps its place."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))

    def step(done: Column, c: Column) -> Column:
        is_digit = c.rlike("[0-9]")
        new = F.when(is_digit, F.substring(digits, done["i"], F.lit(1))).otherwise(c)
        return F.struct(F.concat(done["out"], new).alias("out"), (done["i"] + is_digit.cast("int")).alias("i"))

    return F.aggregate(F.split(text, ""), start, step, lambda done: done["out"])


def card_pseudonym(found: Column, key: str) -> Column:
    """Another card number in the same groups, or NULL when the check digit is wrong."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.when(luhn_sum(digits) % 10 == 0, with_digits(found, F.concat(body, check.cast("string"))))


def date_pseudonym(found: Column, key: str) -> Column:
    """Another date in the same layout, or NULL when there is no such day."""
    numbers = F.regexp_extract_all(found, F.lit(r"\d+"), F.lit(0))
    mark = F.regexp_extract(found, "[-./] ?", 0)
    padded = F.forall(numbers, lambda x: F.length(x) >= 2)

    def ordered(order: str) -> Column:
        y, m, d = (F.get(numbers, F.lit(order.index(c))) for c in "ymd")
        short = F.length(y) == 2
        first = F.when(short, F.lit("2000-01-01")).otherwise(F.lit("1900-01-01")).cast("date")
        high, low = F.when(short, 75).otherwise(256), F.when(short, 487).otherwise(256)  # 75 * 487 days are a century
        written = F.concat_ws("-", F.lpad(y, 4, "20"), F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
        day = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), first)
        pair = feistel(F.floor(day / low), day % low, high, low, key, "date")
        new = F.date_add(first, (pair["a"] * low + pair["b"]).cast("int"))
        parts = {
            "y": F.when(short, F.date_format(new, "yy")).otherwise(F.date_format(new, "yyyy")),
            "m": F.when(padded, F.date_format(new, "MM")).otherwise(F.date_format(new, "M")),
            "d": F.when(padded, F.date_format(new, "dd")).otherwise(F.date_format(new, "d")),
        }
        return F.when(day.between(0, high * low - 1), F.concat(parts[order[0]], mark, parts[order[1]], mark, parts[order[2]]))

    return (
        F.when(F.length(F.get(numbers, F.lit(0))) == 4, ordered("ymd"))
        .when(mark == "/", F.coalesce(ordered("mdy"), ordered("dmy")))
        .otherwise(F.coalesce(ordered("dmy"), ordered("mdy")))
    )


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or the match itself when it is no valid number or date."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    # Two or three digits after four groups of four belong to the number only if it is wrong without them.
    head = F.regexp_extract(found, f"^({FOURS}){GAP}", 1)
    rest = F.substring(found, F.length(head) + 1, F.length(found))
    card = F.coalesce(F.when(head != "", F.concat(card_pseudonym(head, key), rest)), card_pseudonym(found, key))

    # The country code stays, and so does a leading 0 or the first of nine digits, which tells the kind of line.
    country = F.length(F.regexp_extract(digits, COUNTRY, 0)) + found.contains("(0)").cast("int")
    kept = (
        F.when(found.rlike(r"^(?:\+|00)"), country)
        .when(digits.startswith("0") | (n == 9), F.lit(1))
        .otherwise(F.greatest(n - 10, F.lit(0)))
    )
    number = F.concat(F.substring(digits, F.lit(1), kept), permuted_digits(F.substring(digits, kept + 1, n - kept), key, "phone"))

    part = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    octets = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(1 << 16), F.lit(1 << 16), key, "address")
    halves = lambda x: (F.floor(x / 256).cast("string"), (x % 256).cast("string"))
    address = F.when(
        F.forall(part, lambda p: p <= 255), F.concat_ws(".", *halves(octets["a"]), *halves(octets["b"]))
    )

    name = F.regexp_extract(found, "^([^@]*)@", 1)
    letters = F.translate(keyed(key, F.lit("email"), F.lower(found)), "0123456789", "ghijklmnop")
    email = F.concat(F.substring(letters, F.lit(1), F.greatest(F.length(name), F.lit(8))), F.substring(found, F.length(name) + 1, F.length(found)))
    label = F.regexp_extract(found, f"^{LABEL}", 0)
    value = F.substring(found, F.length(label) + 1, F.length(found))
    blocks = F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int"))
    hashed = F.array_join(F.transform(blocks, lambda i: keyed(key, F.lit("credential"), value, F.nullif(i, F.lit(0)))), "")
    secret = F.concat(label, F.substring(hashed, F.lit(1), F.length(value)))
    replaced = (
        F.when(label != "", secret)
        .when(found.contains("@"), email)
        .when(found.rlike(f"^{DATE}$"), date_pseudonym(found, key))
        .when(found.rlike(f"^{ADDRESS}$"), address)
        .when(found.rlike(f"^{PHONE}$"), with_digits(found, number))
        .when(found.rlike(f"^{CARD}$"), card)
    )
    return F.coalesce(replaced, found)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, how many values were replaced.

    ``key`` is a secret of the caller: the same key gives the same pseudonyms
    in every run.  Texts without personal data, empty and NULL ones stay as
    they are (0 replaced).
    """
    found = docs.withColumn("_found", F.regexp_extract_all(text, F.lit(FOUND), F.lit(0)))
    made = found.withColumn("_new", F.transform("_found", lambda m: pseudonym(m, key)))
    pieces = F.transform(F.split(text, FOUND, -1), lambda piece, i: F.concat(piece, F.coalesce(F.get("_new", i), F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return (
        made.withColumn("n_replaced", F.when(F.size("_found") > 0, changed).otherwise(0))
        .withColumn(text, F.when(F.col("n_replaced") > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
        .drop("_found", "_new")
    )
