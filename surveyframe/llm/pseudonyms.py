"""Replace personal data by pseudonyms of the same format, equal for equal values.

Numbers and dates that pass their format's own checks are permuted within the
format by a keyed Feistel network: a card number stays a valid card number, a
date a valid date.  A permutation never maps two values to one, so records
stay linked across documents and nothing else becomes linked.  Mail addresses
have no number to permute; a keyed digest spells their replacement.

Everything here is built from SQL functions.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.tables import read_table

ROUNDS = 8
PIECE = 12  # characters of a mail address that are permuted as one number
LONGEST_PART = 253  # of a mail address
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365  # dates are permuted within the 73,000 days from the first on
KEY_SETTING = "surveyframe.pseudonyms.key"

PHONE = (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?![\w-])"
         r"|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?![\w-])|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-])")
# A domain has at most 127 parts; without that bound a long row of them overflows the stack.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}"
# Bank account numbers have a fixed length in each country, so that a number or word behind one is not taken for its end.
COUNTRIES = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
             22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
             26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
             31: "MT SC", 32: "LC", 33: "RU"}
KNOWN_ACCOUNT = "(?:" + "|".join(
    rf"(?:{c.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, c in COUNTRIES.items()) + r")(?!\w)"
ACCOUNT = rf"(?<!\w)(?:{KNOWN_ACCOUNT}|[A-Z]{{2}}\d{{2}}(?: ?(?!(?<!\w){KNOWN_ACCOUNT})[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?!\w))"
ACCOUNT_PARTS = [rf"^.{{4}}(?: ?[A-Z0-9]{{4}}){{{n}}}{tail}(?!\w)" for n in range(7, 1, -1) for tail in (" ?[A-Z0-9]{1,3}", "")]
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
DATE = r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w./])\d{2}\.\d{2}\.\d{4}(?![\w/])|(?<![\w./])\d{2}/\d{2}/\d{4}(?![\w/])"
# All numbers in a row that may hold a card, up to one that begins another format.
CARD = (r"(?<![\w.-])(?=\d(?:[ -]?\d){12})\d{1,19}+(?!\w|-(?!\d))"
        rf"(?:[ -](?!{PHONE}|{SOCIAL}|{ADDRESS}|{DATE})\d{{1,19}}+(?!\w|-(?!\d)))*+")
# Where a card may stand among other numbers: written as cards are, first those of banks and travel; else all, or all but the first or last number.
CARD_PLACES = [rf"(?<!\w)(?={first}(\d{{13,19}}|\d{{4}}([ -])(?:\d{{4}}\2\d{{4}}\2\d{{4}}|\d{{6}}\2\d{{4,5}}))(?!\w))" for first in ("(?=[3-6])", "")]
CARD_PLACES += [rf"^{before}(\d(?:[ -]?\d){{12,18}}){after}$" for before, after in (("", ""), ("", r"[ -]\d+"), (r"\d+[ -]", ""), (r"\d+[ -]", r"[ -]\d+"))]
# The first format that fits at a place is taken; a look at the next characters spares most places the formats of numbers.
PERSONAL = f"(?=[0-9(+])(?:{'|'.join((PHONE, SOCIAL, ADDRESS, DATE, CARD))})|(?=[A-Z]{{2}}[0-9]{{2}}){ACCOUNT}|{MAIL}"
MAY_BE_PERSONAL = "[0-9][0-9.]|@"  # in all of these formats


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def digest(key: str, *values: Column) -> Column:
    """A SHA-256 that only the key's holder can derive from the values, in hexadecimal."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[v.cast("string") for v in values]), 256)


def permute(key: str, kind: str, value: Column, left: Column, right: Column) -> Column:
    """Permute ``0 <= value < left * right`` by a Feistel network over the value's quotient and remainder by ``right``.

    Each round adds a digest of one half to the other, modulo the other's
    size.  Every round can be undone, so the whole is a permutation.
    """
    def turn(state: Column, k: Column) -> Column:
        noise = F.conv(F.substring(digest(key, F.lit(kind), left, right, k, F.when(k % 2 == 0, state["b"]).otherwise(state["a"])), 1, 15), 16, 10).cast("long")
        return let(noise, lambda n: F.struct(F.when(k % 2 == 0, (state["a"] + n % left) % left).otherwise(state["a"]).cast("long").alias("a"),
                                             F.when(k % 2 == 1, (state["b"] + n % right) % right).otherwise(state["b"]).cast("long").alias("b")))

    def run(value: Column) -> Column:
        halves = F.struct(F.floor((value - value % right) / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turn, lambda s: s["a"] * right + s["b"])

    return let(value, run)


def power(n: Column) -> Column:
    """10 to the ``n``, exactly."""
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute the strings of up to 18 digits of the given length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    return F.lpad(permute(key, kind, digits.cast("long"), power(n - half), power(half)).cast("string"), n, "0")


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def put_back(found: Column, symbols: Column, replaced: Callable[[Column], Column]) -> Column:
    """``found`` with the characters that meet ``replaced`` exchanged, one by one, for as many others; everything between them stays."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return let(symbols, lambda d: F.aggregate(F.split(found, ""), start, lambda s, c: F.when(
        replaced(c), F.struct(F.concat(s["out"], F.substring(d, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")),
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))), lambda s: s["out"]))


def put_digits(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced."""
    return put_back(found, digits, lambda c: c.between("0", "9"))


def luhn(digits: Column) -> Column:
    """The Luhn sum of a number; those with a valid check digit have a multiple of 10."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when((n - i) % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def mod97(text: Column) -> Column:
    """The remainder by 97 of a text whose letters count as 10 to 35."""
    return F.aggregate(F.split(text, ""), F.lit(0), lambda total, c: F.when(c == "", total).when(
        c.between("0", "9"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97)


def card(key: str, found: Column) -> Column:
    """Replace the cards among the numbers of ``found``: permute all digits but the last and set that to the new check digit."""
    def renewed(number: Column) -> Column:
        def fresh(digits: Column) -> Column:
            payload = permute_digits(key, "card", F.substring(digits, F.lit(1), F.length(digits) - 1))
            return let(payload, lambda p: F.concat(p, let(F.concat(p, F.lit("0")), lambda x: (10 - luhn(x) % 10) % 10).cast("string")))

        return put_digits(number, let(digits_of(number), fresh))

    def replace(text: Column, number: Column) -> Column:
        # Letters stand for the digits of replaced cards until all are found.
        place = F.concat(F.lit(r"(?<!\w)"), number, F.lit(r"(?!\w)"))
        return F.when(F.rlike(text, place), F.regexp_replace(text, place, F.translate(renewed(number), "0123456789", "abcdefghij"))).otherwise(text)

    def search(text: Column, place: Column) -> Column:
        valid = F.filter(F.regexp_extract_all(text, place, F.lit(1)), lambda n: let(digits_of(n), luhn) % 10 == 0)
        return F.aggregate(F.array_distinct(valid), text, replace)

    return F.translate(F.aggregate(F.array(*map(F.lit, CARD_PLACES)), found, lambda text, place: let(text, lambda t: search(t, place))), "abcdefghij", "0123456789")


def permute_last(key: str, kind: str, digits: Column, many: int) -> Column:
    """Permute the last ``many`` digits, or all if there are fewer."""
    def run(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - many, F.lit(0))
        return F.concat(F.substring(digits, F.lit(1), kept), let(F.substring(digits, kept + 1, F.lit(many)), lambda d: permute_digits(key, kind, d)))

    return let(digits, run)


def phone(key: str, found: Column) -> Column:
    """Permute the last ten digits, the same with and without a country code."""
    return put_digits(found, permute_last(key, "phone", digits_of(found), 10))


def account(key: str, found: Column) -> Column:
    """The pseudonym of the longest valid account number that ``found`` starts with; the rest stays."""
    ends = F.when(found.rlike(f"^{KNOWN_ACCOUNT}$"), F.array(found)).otherwise(F.filter(
        F.array(*[F.regexp_extract(found, part, 0) for part in ACCOUNT_PARTS]), lambda part: part != ""))
    valid = F.filter(ends, valid_account)
    return F.when(F.size(valid) > 0, let(F.element_at(valid, 1), lambda a: F.concat(
        renewed_account(key, a), F.substring(found, F.length(a) + 1, F.length(found))))).otherwise(found)


def valid_account(found: Column) -> Column:
    plain = F.regexp_replace(found, " ", "")
    rest = F.substring(plain, F.lit(5), F.length(plain))
    return (mod97(F.concat(rest, F.substring(plain, 1, 4))) == 1) & (F.length(digits_of(rest)) > 1)


def renewed_account(key: str, found: Column) -> Column:
    """Permute the last 16 digits of a bank account number, or all it has after its check digits, and renew these."""
    plain = F.regexp_replace(found, " ", "")
    rest = F.substring(plain, F.lit(5), F.length(plain))

    def renewed(digits: Column) -> Column:
        body = F.substring(put_digits(plain, F.concat(F.lit("00"), digits)), F.lit(5), F.length(plain))
        check = F.lpad((98 - mod97(F.concat(body, F.substring(plain, 1, 2), F.lit("00")))).cast("string"), 2, "0")
        return put_digits(found, F.concat(check, digits))

    return let(permute_last(key, "account", digits_of(rest), 16), renewed)


def social(key: str, found: Column) -> Column:
    """Permute among the valid numbers: area 1 to 899 without 666, group from 1, serial from 1."""
    area, group, serial = (F.substring(found, a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - 1 - F.when(area > 666, 1).otherwise(0)
    fresh = permute(key, "social", (place.cast("long") * 99 + group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))

    def written_out(number: Column) -> Column:
        place = F.floor(number / (99 * 9999)) + 1
        return F.concat_ws("-", F.lpad((place + F.when(place > 665, 1).otherwise(0)).cast("string"), 3, "0"),
                           F.lpad((F.floor(number / 9999) % 99 + 1).cast("string"), 2, "0"), F.lpad((number % 9999 + 1).cast("string"), 4, "0"))

    return F.when(valid, let(fresh, written_out)).otherwise(found)


def address(key: str, found: Column) -> Column:
    """Permute among all internet addresses."""
    octets = [F.element_at(F.split(found, r"\."), i).cast("long") for i in (1, 2, 3, 4)]
    valid = F.greatest(*octets) < 256
    fresh = permute(key, "address", ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3], F.lit(65536), F.lit(65536))
    dotted = let(fresh, lambda x: F.concat_ws(".", *[F.shiftright(x, n).bitwiseAND(255).cast("string") for n in (24, 16, 8, 0)]))
    return F.when(valid, dotted).otherwise(found)


def date(key: str, found: Column) -> Column:
    """Permute the dates of 200 years, written year-month-day, day.month.year or month/day/year, or else day/month/year.

    The pseudonym keeps the order of its date.  With slashes and a day up to
    12, a pseudonym in one order may look like that of another date in the other.
    """
    part = lambda a, n: F.substring(found, a, n)
    dotted, slashed = F.contains(found, F.lit(".")), F.contains(found, F.lit("/"))
    day_first = dotted | slashed & (part(1, 2) > "12")
    iso = F.when(day_first, F.concat_ws("-", part(7, 4), part(4, 2), part(1, 2))).when(slashed, F.concat_ws("-", part(7, 4), part(1, 2), part(4, 2))).otherwise(found)
    day = F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY).cast("date"))
    fresh = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(key, "date", day.cast("long"), F.lit(YEARS), F.lit(DAYS)).cast("int"))
    text = let(fresh, lambda d: F.when(dotted, F.date_format(d, "dd.MM.yyyy")).when(day_first, F.date_format(d, "dd/MM/yyyy"))
               .when(slashed, F.date_format(d, "MM/dd/yyyy")).otherwise(d.cast("string")))
    return F.when(day.between(0, YEARS * DAYS - 1), text).otherwise(found)


def permute_letters(key: str, kind: Column, text: Column) -> Column:
    """Permute the texts of small letters and digits of the same length, piece by piece; ``kind`` and all other pieces steer each piece."""
    powers = F.array(*[F.lit(36**i) for i in range(PIECE // 2 + 1)])

    def turn(text: Column, at: Column) -> Column:
        before, piece, after = F.substring(text, F.lit(1), at), F.substring(text, at + 1, F.lit(PIECE)), F.substring(text, at + PIECE + 1, F.length(text))
        half = F.floor(F.length(piece) / 2).cast("int")
        fresh = permute(key, F.concat_ws("/", kind, before, after), F.conv(piece, 36, 10).cast("long"),
                        F.element_at(powers, F.length(piece) - half + 1), F.element_at(powers, half + 1))
        return F.concat(before, F.lpad(F.lower(F.conv(fresh.cast("string"), 10, 36)), F.length(piece), "0"), after)

    return F.when(text == "", text).otherwise(F.aggregate(F.sequence(F.lit(0), F.length(text) - 1, F.lit(PIECE)), text, turn))


def mail(key: str, found: Column) -> Column:
    """Permute the letters and digits of the name, and those of the domain below its last part; case does not matter.

    Longer parts than an address may have get letters from a digest.
    """
    whole = F.lower(found)
    domain = F.regexp_extract(whole, "@(.*)[.]", 1)

    def renewed(part: Column, kind: Column) -> Column:
        letters = F.regexp_replace(part, "[^a-z0-9]", "")
        spelled = F.substring(F.repeat(digest(key, kind, part), F.floor(F.length(part) / 64).cast("int") + 1), F.lit(1), F.length(part))
        return F.when(F.length(part) <= LONGEST_PART, put_back(part, permute_letters(key, kind, letters), lambda c: c.between("0", "9") | c.between("a", "z"))).otherwise(spelled)

    return F.concat(renewed(F.substring_index(whole, "@", 1), F.concat(F.lit("mail@"), domain)), F.lit("@"), renewed(domain, F.lit("domain")),
                    F.regexp_extract(found, "[.][A-Za-z]+$", 0))


def pseudonym(key: str, found: Column) -> Column:
    """The pseudonym of one match of ``PERSONAL``; a number or date that fails its format's checks stays."""
    return (F.when(F.contains(found, F.lit("@")), mail(key, found))
            .when(found.rlike(r"^[(+]|^\d{3}-\d{3}-\d{4}$"), phone(key, found))
            .when(found.rlike("^[A-Z]"), account(key, found))
            .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), social(key, found))
            .when(found.rlike(r"^\d{1,3}[.]\d{1,3}[.]\d{1,3}[.]\d{1,3}$"), address(key, found))
            .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$|^\d{2}[./]\d{2}[./]\d{4}$"), date(key, found))
            .otherwise(card(key, found)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all rows and other columns stay as they are.

    Null and empty texts stay; repeated rows stay equal; a text keeps its
    length.  Whoever has the key can undo the permutations, so it must be secret.
    """
    text = F.col("text")
    between = F.split(text, PERSONAL, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda m: pseudonym(key, m))
    rebuilt = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn("text", F.when(text.rlike(MAY_BE_PERSONAL) & text.rlike(PERSONAL), rebuilt).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The key in the session's settings; without one, a public word and a warning."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: the pseudonyms use a public key, and anyone can undo them", stacklevel=2)
    return key or "public"


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' texts with personal data replaced, under the key in the session setting ``surveyframe.pseudonyms.key``.

    Without that setting the key is a fixed word: links and formats are the same, but anyone can undo it.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
