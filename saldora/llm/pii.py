"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting that holds the secret key.
KEY_SETTING = "saldora.pseudonym.key"
#: Characters that are permuted among themselves; all others stay where they are.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Countries by the length of their account numbers (IBAN).
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(rf"(?:{lands.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, lands in ACCOUNT_LENGTHS.items())
#: Formats in the order in which they are tried at a place in the text.
FORMATS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": rf"(?<![\p{{L}}\p{{N}}])(?:{ACCOUNTS})(?![\p{{L}}\p{{N}}])",
    "ip": rf"(?<![\p{{L}}\p{{N}}.]){OCTET}(?:\.{OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
    "date": r"(?<![\p{L}\p{N}./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\p{L}\p{N}]|[./-]\d)",
    "social": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}]|-\d)",
    "card": r"(?<![\p{L}\p{N}])(?=\d(?:[ -]?\d){12})\d++(?!\p{L})(?:[ -]\d++(?![\p{L}\p{N}]))*+",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?![\p{L}\p{N}])|(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d){7,12}(?![\p{L}\p{N}])",
}
#: Days that dates are permuted within: those of 200 years, in a grid of 17 by 4297.
FIRST_DAY, DAY_GRID = "1900-01-01", (17, 4297)
ROUNDS = 8


def permute(values: Column, sizes: Column, key: str) -> Column:
    """Keyed permutation of a list of small numbers, each below its entry in ``sizes``.

    A Feistel network: the halves take turns, and in each round every number of one half is moved
    on, within its size, by a keyed hash of the whole other half. So equal lists give equal
    results and different ones stay different.
    """
    half = F.ceil(F.size(values) / 2).cast("int")
    pairs = F.arrays_zip(values.alias("v"), sizes.alias("m"))
    start = F.struct(F.slice(pairs, F.lit(1), half).alias("a"), F.slice(pairs, half + 1, F.size(values)).alias("b"))

    def turn(state: Column, number: Column) -> Column:
        other = F.array_join(F.transform(state["b"], lambda p: p["v"].cast("string")), ",")

        def move(pair: Column, place: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), place.cast("string"), other), 256)
            by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.struct(((pair["v"] + by) % pair["m"]).cast("int").alias("v"), pair["m"].alias("m"))

        return F.struct(state["b"].alias("a"), F.transform(state["a"], move).alias("b"))

    # After an even number of rounds the halves stand in their first order again.
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return F.transform(F.concat(done["a"], done["b"]), lambda p: p["v"])


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def permute_text(text: Column, key: str) -> Column:
    """Permute letters and digits within their kind; everything else keeps its place."""
    def kind(char: Column) -> Column:
        places = [F.struct(F.lit(k).alias("k"), (F.instr(F.lit(letters), char) - 1).alias("v"), F.lit(len(letters)).alias("m")) for k, letters in enumerate(ALPHABETS)]
        other = F.struct(F.lit(-1).alias("k"), F.lit(0).alias("v"), F.lit(1).alias("m"))
        return F.coalesce(*[F.when(p["v"] >= 0, p) for p in places], other)

    chars = _characters(text)
    kinds = F.transform(chars, kind)
    moved = permute(F.transform(kinds, lambda p: p["v"]), F.transform(kinds, lambda p: p["m"]), key)
    letters = F.array(*map(F.lit, ALPHABETS))
    zipped = F.arrays_zip(chars.alias("c"), kinds.alias("p"), moved.alias("v"))
    new = F.transform(zipped, lambda z: F.when(z["p"]["k"] < 0, z["c"]).otherwise(F.substring(F.get(letters, z["p"]["k"]), z["v"] + 1, F.lit(1))))
    return F.array_join(new, "")


def luhn_sum(digits: Column) -> Column:
    """Sum of all digits with every second one from the right, but the last, doubled and its digits added."""
    places = F.transform(F.reverse(_characters(digits)), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, x: a + x)


def _reformat(like: Column, new: Column, places: str) -> Column:
    """Put the characters of ``new`` in the places of ``like`` whose characters match ``places``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    done = F.aggregate(_characters(like), start, lambda s, c: F.when(
        c.rlike(places), F.struct(F.concat(s["text"], F.substring(new, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))
    return done["text"]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _mark_cards(found: Column) -> Column:
    """Put a bar before and behind each card number in a row of digit groups.

    Tries all runs of whole groups with 13 to 19 digits; of overlapping ones with a right checksum the longest counts, then the first.
    """
    def longest(groups: Column, at: Column) -> Column:
        def run(n: Column) -> Column:
            digits = F.regexp_replace(F.array_join(F.slice(groups, at, n), ""), r"\D", "")
            return F.when((at + n <= F.size(groups) + 1) & F.length(digits).between(13, 19) & (luhn_sum(digits) % 10 == 0), F.struct(F.length(digits).alias("digits"), n.alias("n")))

        return F.array_max(F.transform(F.sequence(F.lit(1), F.lit(19)), run))

    def mark(groups: Column, runs: Column) -> Column:
        def step(done: Column, at: Column) -> Column:
            run = F.get(runs, at - 1)
            card = run.isNotNull() & ~F.exists(F.slice(runs, at, F.coalesce(run["n"], F.lit(1))), lambda other: F.coalesce(other["digits"] > run["digits"], F.lit(False)))
            marked = F.concat(done["text"], F.lit("|"), F.array_join(F.slice(groups, at, run["n"]), ""), F.lit("|"))
            return (F.when(at < done["next"], done).when(card, F.struct(marked.alias("text"), (at + run["n"]).alias("next")))
                    .otherwise(F.struct(F.concat(done["text"], F.get(groups, at - 1)).alias("text"), (at + 1).alias("next"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step)["text"]

    return _with(F.regexp_extract_all(found, F.lit(r"\d+[ -]?"), F.lit(0)), lambda groups: _with(
        F.transform(F.sequence(F.lit(1), F.size(groups)), lambda at: longest(groups, at)), lambda runs: mark(groups, runs)))


def _card(found: Column, key: str) -> Column:
    """Permute all digits of each card number but the last, then make its checksum right.

    Dates, social security and phone numbers between them are replaced too; other numbers stay.
    """
    def renew(card: Column) -> Column:
        digits = F.regexp_replace(card, r"\D", "")
        body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        check = F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")
        return _reformat(card, F.concat(body, check), r"\d")

    others = ("date", "social", "phone")
    return F.array_join(F.transform(F.split(_mark_cards(found), r"\|"), lambda piece, k: F.when(k % 2 == 1, renew(piece)).otherwise(_replace(piece, others, key))), "")


def _mod97(text: Column) -> Column:
    """Remainder of an account number read as digits, letters from A on counting as 10 and up."""
    def add(rest: Column, char: Column) -> Column:
        value = F.ascii(char) - F.when(char <= "9", 48).otherwise(55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(_characters(text), F.lit(0), add)


def _iban(found: Column, key: str) -> Column:
    """Permute the account part and renew the check digits; numbers with wrong ones stay."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    land, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    new = permute_text(account, key)
    check = F.lpad((98 - _mod97(F.concat(new, land, F.lit("00")))).cast("string"), 2, "0")
    valid = _mod97(F.concat(account, F.substring(plain, 1, 4))) == 1
    return F.when(valid, _reformat(found, F.concat(land, check, new), "[^ ]")).otherwise(found)


def _ip(found: Column, key: str) -> Column:
    numbers = F.transform(F.split(found, r"\."), lambda n: n.cast("int"))
    return F.array_join(F.transform(permute(numbers, F.array_repeat(F.lit(256), 4), key), lambda n: n.cast("string")), ".")


def _date(found: Column, key: str) -> Column:
    """Move a valid date to another day, written the same way; impossible dates stay.

    Dates with slashes are read month first, and day first where that is impossible. The latter
    move among days after the 12th, so that no pseudonym reads as one of a month-first date.
    """
    first = F.lit(FIRST_DAY).cast("date")
    styles = (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("/", "dd/MM/yyyy"))

    def read(mark: str, style: str) -> Column:
        day = F.when(F.contains(found, F.lit(mark)), F.datediff(F.try_to_timestamp(found, F.lit(style)).cast("date"), first))
        return F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(style).alias("style"), F.lit(False).alias("done")))

    def move(date: Column, _: Column) -> Column:
        def end(moved: Column) -> Column:
            day = moved[0] * DAY_GRID[1] + moved[1]
            return F.struct(day.alias("day"), date["style"].alias("style"), ((date["style"] != styles[-1][1]) | (F.dayofmonth(F.date_add(first, day)) > 12)).alias("done"))

        grid = F.array((date["day"] / DAY_GRID[1]).cast("int"), date["day"] % DAY_GRID[1])
        return F.when(date["done"], date).otherwise(_with(permute(grid, F.array(*map(F.lit, DAY_GRID)), key), end))

    def write(date: Column) -> Column:
        return F.coalesce(*[F.when(date["style"] == style, F.date_format(F.date_add(first, date["day"]), style)) for _, style in styles], found)

    # Moving on from a day after the 12th reaches such a day again; two in five moves miss, so 64 are enough.
    return _with(F.coalesce(*[read(*style) for style in styles]), lambda date: F.when(date.isNull(), found).otherwise(
        _with(F.aggregate(F.sequence(F.lit(1), F.lit(64)), date, move), write)))


def _phone(found: Column, key: str) -> Column:
    """Permute the number behind the country code."""
    code = F.regexp_extract(found, r"^(?:\+\d{1,3}(?=\D)|\+\d\d)?", 0)
    number = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _reformat(number, permute_text(F.regexp_replace(number, r"\D", ""), key), r"\d"))


def _social(found: Column, key: str) -> Column:
    """Permute a number until it is one that can be given out; numbers of areas and groups that never are stay."""
    given = r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"

    def move(state: Column, _: Column) -> Column:
        return F.when(state["done"], state).otherwise(_with(permute_text(state["text"], key), lambda new: F.struct(new.alias("text"), new.rlike(given).alias("done"))))

    # Moving on from such a number reaches one again; one in nine moves misses, so 24 are enough.
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(24)), F.struct(found.alias("text"), F.lit(False).alias("done")), move)["text"]
    return F.when(found.rlike(given), moved).otherwise(found)


def _email(found: Column, key: str) -> Column:
    """Permute the name and each word of the domain but the last."""
    end = F.regexp_extract(found, r"\.\p{L}+$", 0)
    return F.concat(permute_text(F.substring(found, F.lit(1), F.length(found) - F.length(end)), key), end)


MAKERS = {"email": _email, "iban": _iban, "ip": _ip, "date": _date, "social": _social, "card": _card, "phone": _phone}


def _any_of(names: Iterable[str]) -> str:
    return "|".join(f"(?:{FORMATS[name]})" for name in names)


def _replace(text: Column, names: tuple[str, ...], key: str) -> Column:
    """Cut the text at all places that one of the formats fits, and put the permuted form of each found string back."""
    def new(found: Column) -> Column:
        return reduce(lambda rest, name: F.when(found.rlike(f"^(?:{FORMATS[name]})$"), MAKERS[name](found, key)).otherwise(rest), reversed(names), found)

    pieces = F.split(text, _any_of(names), -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(_any_of(names)), F.lit(0)), new)
    return F.array_join(F.zip_with(pieces, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def pseudonymise(text: Column, key: str) -> Column:
    """Replace everything personal in a text; texts without any stay as they are."""
    return F.when(text.rlike("[0-9@]") & text.rlike(_any_of(FORMATS)), _replace(text, tuple(FORMATS), key)).otherwise(text)


def secret_key(spark: SparkSession) -> str:
    """The session's key for pseudonyms, or a random one for this call."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def without_personal_data(documents: DataFrame, key: str | None = None) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms; all other columns and all rows stay.

    E-mail addresses, phone numbers, IPv4 addresses, card numbers with a right checksum, account
    numbers (IBAN) with right check digits, US social security numbers and valid dates of 1900 to 2099 get another value of
    the same format, permuted with ``key``. Equal values get equal pseudonyms in all documents,
    different ones stay different. Numbers that fail their check are no personal data and stay.
    Null stays null, empty stays empty.

    Whoever has the key can undo the permutation, so keep it secret. Without ``key`` the session setting
    ``saldora.pseudonym.key`` counts; if that is unset too, a random key is used once and
    forgotten, and pseudonyms can't be linked with those of other runs.
    """
    return documents.withColumn("text", pseudonymise(F.col("text"), key or secret_key(documents.sparkSession)))
