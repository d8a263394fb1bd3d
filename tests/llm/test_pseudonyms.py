"""Pseudonyms keep format and validity, never collide, and leave everything else as it is.

All personal data here is made up for the test.
"""

import re
from datetime import date

from pyspark.sql import functions as F

from surveyframe.llm.pseudonyms import permute, pseudonymise


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymise(docs, key).orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_permutation(spark):
    for left, right in ((7, 13), (10, 1), (1, 9), (30, 30)):
        got = spark.range(left * right).select(permute("k", "x", F.col("id"), F.lit(left), F.lit(right)).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(left * right))


def test_formats_stay_valid(spark):
    cards = ["4111111111111111", "4111-1111-1111-1111", "5500 0000 0000 0004"]
    got = replaced(spark, cards)
    assert all(luhn(x) and x != y and re.sub(r"\d", "0", x) == re.sub(r"\d", "0", y) for x, y in zip(got, cards))
    assert got[1].replace("-", "") == got[0] != got[2].replace(" ", "")

    phones = replaced(spark, ["+1 (243) 555-5526", "(243) 555-5526", "243-555-5526", "+49 30 1234 5678"])
    assert phones[0].startswith("+1 (") and phones[0][3:] == phones[1] and re.sub(r"\D", "", phones[1]) == re.sub(r"\D", "", phones[2])
    assert re.fullmatch(r"\+\d\d \d\d \d{4} \d{4}", phones[3]) and phones[3] != "+49 30 1234 5678"

    iban = replaced(spark, ["GB82 WEST 1234 5698 7654 32"])[0]
    plain = iban.replace(" ", "")
    assert re.fullmatch(r"GB\d\d WEST \d{4} \d{4} \d{4} \d\d", iban) and iban != "GB82 WEST 1234 5698 7654 32"
    assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1

    days = [date.fromisoformat(replaced(spark, ["born 1987-06-05."])[0][5:15])]
    dotted, slashed = replaced(spark, ["05.06.1987", "06/05/1987"])
    days += [date(int(dotted[6:]), int(dotted[3:5]), int(dotted[:2])), date(int(slashed[6:]), int(slashed[:2]), int(slashed[3:5]))]
    assert days[0] == days[1] == days[2] != date(1987, 6, 5)

    social, address, mail = replaced(spark, ["123-45-6789", "from 10.20.30.255.", "a.b.78@mail6.example.com, x"])
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", social) and social != "123-45-6789"
    assert address[:5] == "from " and address[-1] == "." and all(int(x) < 256 for x in address[5:-1].split("."))
    assert re.fullmatch(r"[a-z0-9]\.[a-z0-9]\.[a-z0-9]{2}@[a-z0-9]{5}\.[a-z0-9]{7}\.com, x", mail)


def test_day_first_dates(spark):
    iso, slashed, invalid = replaced(spark, ["1990-12-25", "né le 25/12/1990", "25/13/1990 31/02/1990"])
    assert slashed == f"né le {iso[8:]}/{iso[5:7]}/{iso[:4]}" and iso != "1990-12-25"
    assert invalid == "25/13/1990 31/02/1990"


def test_numbers_beside_cards_and_accounts(spark):
    card, account = replaced(spark, ["4111 1111 1111 1111", "ES91 2100 0418 4502 0005 1332"])
    beside = ["{} 12/27", "{} 123", "3 {}", "2 {} 123 4", "{} 10.11", "{}-123", "({})"]
    assert replaced(spark, [t.format("4111 1111 1111 1111") for t in beside]) == [t.format(card) for t in beside]
    beside = ["{} 12", "{} USD", "{} 1234 is", "{} WEST", "AB12 {}", "({})"]
    assert replaced(spark, [t.format("ES91 2100 0418 4502 0005 1332") for t in beside]) == [t.format(account) for t in beside]
    other, social, day, short = replaced(spark, ["5500 0000 0000 0004", "123-45-6789", "1987-06-05", "4222 2222 2222 2"])
    assert replaced(spark, ["4111 1111 1111 1111 5500 0000 0000 0004 123-45-6789 1987-06-05 4111 1111 1111 1111", "4222 2222 2222 2 12/27",
                            "ES91 2100 0418 4502 0005 1332 4111 1111 1111 1111"]) == [
        f"{card} {other} {social} {day} {card}", f"{short} 12/27", f"{account} {card}"]
    assert replaced(spark, ["1 " * 50_000]) == ["1 " * 50_000]


def test_links_and_keys(spark):
    texts = ["call +1 (243) 555-5526 or 8.8.4.4", "8.8.4.4 +1 (243) 555-5526"]
    one, two = replaced(spark, texts)
    assert one.split(" or ")[1] == two.split(" ")[0] and one[5:22] == two[-17:]
    assert replaced(spark, texts, "other key")[0] != one


def test_all_else_stays(spark):
    texts = [None, "", "é 4111111111111112 300.1.1.1 2023-02-30 000-12-3456 v1.2.3 12345", "$1 \\ \x01 1,234.56 +5 (a) x@y", "1850-01-01", "7" * 200_000]
    assert replaced(spark, texts) == texts
    docs = spark.createDataFrame([(1, "1.1.1.1", "1.1.1.1")], "doc_id long, text string, found string")
    assert pseudonymise(docs, "k").first().found == "1.1.1.1" != pseudonymise(docs, "k").first().text
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_mail_names_never_collide(spark):
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    names = [a + b for a in letters for b in letters] + ["ab.c", "a.bc", "first.last-name+tag_of_some_length", "x" * 300]
    got = replaced(spark, [f"{n}@example.org" for n in names])
    assert len({g.split("@")[0] for g in got}) == len(names) and len({g.split("@")[1] for g in got}) == 1
    assert [len(g) for g in got] == [len(n) + 12 for n in names]
    domains = replaced(spark, [f"me@{a}{b}.fr" for a in letters for b in letters])
    assert len({d.split("@")[1] for d in domains}) == 36 * 36
    assert replaced(spark, ["Me@Example.org"]) == replaced(spark, ["me@example.org"])


def test_long_rows_of_parts(spark):
    got = replaced(spark, ["x@" + "b." * 20_000 + "com", "x" * 100_000 + "@b.com", "1 " * 30_000, "1." * 30_000, "+1" * 30_000])
    assert [len(g) for g in got] == [40_005, 100_006, 60_000, 60_000, 60_000]
