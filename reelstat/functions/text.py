"""Column expressions over text: ids, titles, years, money and flags.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str

# Pattern values that the catalog and the landed pages rely on.
KEY_YEAR_SUFFIX = r" \([0-9]{4}\)\z"       # a final " (YYYY)" that ends the title exactly
NOT_KEY_CHARS = r"[^a-z0-9]+"              # everything a title key drops
IMDB_ID_PATTERN = r"\Att[0-9]{7,9}\z"      # title-catalog id: tt + 7 to 9 digits
ENTITY_ID_PATTERN = r"\AQ[0-9]+\z"         # lookup item id: Q + digits
WHOLE_INT_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def imdb_key(imdb_id: ColumnOrName) -> Column:
    """Key of a catalog number in the title catalog: 'tt' and at least seven digits, with leading zeros."""
    number = _col(imdb_id)
    zeros = F.repeat(F.lit("0"), F.greatest(F.lit(7) - F.length(number), F.lit(0)))
    return F.concat(F.lit("tt"), zeros, number)


def whole_int(text: ColumnOrName) -> Column:
    """Integer value of text that is a whole decimal number, else NULL."""
    c = _col(text)
    return F.when(c.rlike(WHOLE_INT_PATTERN), F.trim(c).try_cast("int"))


def title_year(title: ColumnOrName) -> Column:
    """The four digits in brackets that end a title (white space after them aside), else NULL."""
    ending = F.right(F.regexp_replace(_col(title), r"\s+\z", ""), F.lit(6))
    return F.when(ending.rlike(r"\A\([0-9]{4}\)\z"), F.substring(ending, 2, 4).try_cast("int"))


def resolve_year(catalog_year: ColumnOrName, title: ColumnOrName) -> Column:
    """The title catalog's year when known, else the year written in the title."""
    return F.coalesce(_col(catalog_year), title_year(title))


def key_text(text: ColumnOrName) -> Column:
    """Lower-case the text and drop every character other than a-z and 0-9."""
    return F.regexp_replace(F.lower(_col(text)), NOT_KEY_CHARS, "")


def title_key(title: ColumnOrName) -> Column:
    """Matching key of a catalog title: drop a final ' (YYYY)', then key_text."""
    return key_text(F.regexp_replace(_col(title), KEY_YEAR_SUFFIX, ""))


def loose_key(title: ColumnOrName) -> Column:
    """Key text without an article before the title or, after a comma, behind it."""
    bare = F.regexp_replace(_col(title), r"(?i)\A(?:the|an?) ", "")
    return key_text(F.regexp_replace(bare, r"(?i), (?:the|an?)\z", ""))


def loose_title_key(title: ColumnOrName) -> Column:
    """The loose key of a catalog title: drop a final ' (YYYY)', then loose_key."""
    return loose_key(F.regexp_replace(_col(title), KEY_YEAR_SUFFIX, ""))


def split_list(text: ColumnOrName, sep: str) -> Column:
    """Delimited text to an array; every separator splits, empty pieces kept."""
    import re as _re
    return F.split(_col(text), _re.escape(sep), -1)


def blank_to_null(text: ColumnOrName) -> Column:
    """Strip all Unicode white space at both ends; an empty result becomes NULL."""
    stripped = strip_unicode(text)
    return F.when(stripped != "", stripped)


def strip_unicode(text: ColumnOrName) -> Column:
    """Remove Unicode white space (including no-break spaces and tabs) at both ends."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def strip_marks(title: ColumnOrName) -> Column:
    """Remove trailing spaces, daggers, double daggers and asterisks."""
    return F.regexp_replace(_col(title), "[ †‡*]+\\z", "")


def parse_rank(text: ColumnOrName) -> Column:
    """Digits at the start of the text when followed by a word boundary."""
    digits = F.regexp_extract(_col(text), r"^(\d+)\b", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_year(text: ColumnOrName) -> Column:
    """The first whole-word four-digit number starting 19 or 20."""
    year = F.regexp_extract(_col(text), r"\b((?:19|20)\d{2})\b", 1)
    return F.when(year != "", year.try_cast("int"))


def parse_usd(text: ColumnOrName) -> Column:
    """Digits and commas after the first '$' (spaces allowed), as a whole number of dollars."""
    amount = F.regexp_extract(_col(text), r"(?U)\$\s*([0-9,]+)", 1)
    return F.when(amount != "", F.regexp_replace(amount, ",", "").try_cast("long"))


def entity_id(url: ColumnOrName) -> Column:
    """The text after the last '/' of an entity URL."""
    return F.substring_index(_col(url), "/", -1)


def is_imdb_id(value: ColumnOrName) -> Column:
    """Whole value is 'tt' plus 7 to 9 digits (NULL is not)."""
    return F.coalesce(_col(value).rlike(IMDB_ID_PATTERN), F.lit(False))


def is_entity_id(value: ColumnOrName) -> Column:
    """Whole value is 'Q' plus digits (NULL is not)."""
    return F.coalesce(_col(value).rlike(ENTITY_ID_PATTERN), F.lit(False))


def null_safe_key(key: ColumnOrName, salt: ColumnOrName) -> Column:
    """A join key that spreads NULL keys over all partitions.

    A NULL key never matches in an equi-join, but a shuffle sends every NULL
    row to one task.  Replacing NULL by a text no real key can equal (it
    starts with a NUL character) and that varies with ``salt`` keeps the
    non-matching rows spread out.
    """
    k = _col(key)
    return F.coalesce(k, F.concat(F.lit("\u0000"), _col(salt).cast("string")))


def checksum(content: ColumnOrName, algorithm: str = "sha256") -> Column:
    """Lower-case hex digest of bytes or text: 'md5' or 'sha256'."""
    c = _col(content)
    if algorithm == "md5":
        return F.md5(c)
    if algorithm == "sha256":
        return F.sha2(c, 256)
    raise ValueError(f"unsupported digest {algorithm!r}")


# One CSV field after a comma: a double-quoted field (quotes inside doubled) or
# a run of characters without commas.  Possessive, so long fields need no stack.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_fields(line: ColumnOrName, null_text: str | None = "\\N") -> Column:
    """The fields of one comma-separated record as an array of strings.

    Quoted fields lose their quotes and doubled quotes become one; an empty
    unquoted field stays the empty string and ``null_text`` becomes NULL.
    An empty line has no fields; fields missing from a short record are
    simply absent (``get`` gives NULL).  Spark's ``from_csv`` cannot tell an
    empty field from NULL, which is why records are split this way.
    """
    text = _col(line)
    raw = F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1))

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(field)
        if null_text is None:
            return value
        return F.when(field == F.lit(null_text), F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)
