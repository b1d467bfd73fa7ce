"""Bank inputs: landed feed records and uploaded statement files.

Statement files are stored whole, one row per file, and parsed within that row
by built-in functions: decode (UTF-8 when valid, else Latin-1), split into
lines, find the ``Buchung;`` header line, cut the lines below it into records
(a quoted field may hold a line break) and map fields by header name. Only the
finished records become rows, so no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldora.functions.money import feed_amount, german_number

#: Statement header names and the field each one fills; other columns are ignored.
STATEMENT_HEADER = {
    "Buchung": "booking_date",
    "Wertstellungsdatum": "entry_date",
    "Auftraggeber/Empfänger": "applicant_name",
    "Buchungstext": "posting_text",
    "Verwendungszweck": "purpose",
    "Saldo": "saldo",
    "Betrag": "amount",
}
STATEMENT_FIELDS = ["booking_date", "entry_date", "applicant_name", "posting_text", "purpose", "saldo", "amount"]
HEADER_PREFIX = "Buchung;"
#: A quoted part, and a field: quotes count only at its start, and an unclosed one is plain text.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}[^;\n]*+|[^;\n]*+)'
#: Stands between a line's number and its text while records are cut.
_MARK = "\x01"
_RECORD = rf'(?:^|(?<=\n))\d++{_MARK}{_FIELD}(?:;{_FIELD})*+'

FEED_COLUMNS = ["delivery_id", "seq", "iban", "fetched_at", "date", "entry_date", "guessed_entry_date", "amount",
                "applicant_name", "applicant_iban", "bank_reference", "end_to_end_reference", "purpose",
                "posting_text", "closing_balance"]


def parse_bank_feed(feed: DataFrame) -> DataFrame:
    """Typed feed records: the amount text becomes money, everything else is kept as delivered."""
    return feed.withColumn("amount", feed_amount(F.col("amount")))


def decode_text(content: Column) -> Column:
    """UTF-8 (a leading BOM removed) when the bytes are valid UTF-8, else Latin-1."""
    utf8 = F.regexp_replace(F.decode(content, "UTF-8"), r"^\uFEFF", "")
    return F.when(F.is_valid_utf8(content), utf8).otherwise(F.decode(content, "ISO-8859-1"))


#: White space as Python's str.strip sees it: ASCII, separators and Unicode spaces (Java regex).
WHITESPACE = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _lstrip(col: Column) -> Column:
    return F.regexp_replace(col, "^" + WHITESPACE + "+", "")


def _fields(record: Column) -> Column:
    """Fields of one record, unquoted."""
    def plain(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, rf'^"((?:[^"]++|"")*+)"', 1), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(f"^{_QUOTED}"), F.concat(inner, F.regexp_replace(field, f"^{_QUOTED}", ""))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(f";({_FIELD})"), F.lit(1)), plain)


def statement_lines(files: DataFrame) -> DataFrame:
    """Each file with its ``lines`` and the place of its header line, ``header_line`` (0 without one)."""
    lines = files.withColumn("lines", F.split(decode_text(F.col("content")), "\r?\n", -1)).drop("content")
    is_header = F.transform("lines", lambda line: _lstrip(line).startswith(HEADER_PREFIX))
    return lines.withColumn("header_line", F.coalesce(F.array_position(is_header, True), F.lit(0)).cast("int"))


def statement_records(files: DataFrame) -> DataFrame:
    """Records below each file's header: ``file_id, iban, header, line_no, fields``.

    ``line_no`` is the 1-based line where the record starts; its continuation
    lines are joined with LF.
    """
    known = statement_lines(files).where("header_line > 0")
    numbered = F.transform("lines", lambda line, i: F.concat((i + 1).cast("string"), F.lit(_MARK), line))
    body = F.array_join(F.slice(numbered, F.col("header_line") + 1, F.size("lines")), "\n")
    header = F.transform(_fields(_lstrip(F.element_at("lines", F.col("header_line")))), F.trim)
    records = known.select("file_id", "iban", header.alias("header"), F.explode(F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0))).alias("record"))
    text = F.regexp_replace(F.regexp_replace("record", rf"\n\d+{_MARK}", "\n"), rf"^\d+{_MARK}", "")
    # The generator keeps Spark from splitting the record again for every field that is looked up.
    return records.select("file_id", "iban", "header", F.substring_index("record", _MARK, 1).cast("int").alias("line_no"),
                          F.explode(F.array(_fields(text))).alias("fields"))


def rejected_statement_files(files: DataFrame) -> DataFrame:
    """Files without a ``Buchung;`` header line: ``file_id, iban, file_name, reason``."""
    return statement_lines(files).where("header_line = 0").select("file_id", "iban", "file_name", F.lit("no header").alias("reason"))


def _german_date(col: Column) -> Column:
    return F.try_to_date(F.trim(col), "d.M.yyyy")


def parse_bank_statements(files: DataFrame) -> DataFrame:
    """Booking rows of every file: ``file_id, line_no, iban, booking_date, entry_date,
    applicant_name, posting_text, purpose, saldo, amount``.

    Columns map by header name; footers and rows without a valid booking date
    or amount are dropped. Files without a header yield no rows.
    """
    body = statement_records(files.select("file_id", "iban", "content"))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
        return F.when(value != "", value)

    parse = {"booking_date": _german_date, "entry_date": _german_date, "saldo": german_number,
             "amount": german_number}
    cols = {target: parse.get(target, lambda c: c)(field(name)) for name, target in STATEMENT_HEADER.items()}
    out = body.select("file_id", "line_no", "iban", *[cols[c].alias(c) for c in STATEMENT_FIELDS])
    return out.where(F.col("booking_date").isNotNull() & F.col("amount").isNotNull())
