"""Column expressions shared by readers, exporters and reports.

Every function here takes and returns ``pyspark.sql.Column`` objects, so
they compile into the surrounding projection and stay inside whole-stage
code generation. None of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(5,4)"

# Separators used to build surrogate-key text: unit separator between parts,
# record separator standing for a null part.
KEY_PART_SEPARATOR = "\u001f"
KEY_NULL_PART = "\u001e"

# The six spellings of a document time that shops have written, tried in
# this order. The EDIFACT writer turns ':' into '?', hence the second one.
DOCUMENT_TIME_PATTERNS = (
    "yyyy-MM-dd;HH:mm:ss",
    "yyyy-MM-dd;HH'?'mm'?'ss",
    "yyyy-MM-dd__HH:mm:ss",
    "dd-MM-yyyy__HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy_MM_dd'T'HH:mm:ss",
)

# Text a document writes for a null value of a numeric field is empty, and
# anything that fails these shapes loads as null.
QUANTITY_SHAPE = r"^[+-]?[0-9]+$"
MONEY_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text becomes null; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def key64(*parts) -> Column:
    """Stable 64-bit surrogate key of a natural key.

    The parts are joined with U+001F (a null part written as U+001E), hashed
    with MD5, and the first 15 hex digits are read as a base-16 integer. The
    key depends only on the natural key, so any batch, in any order, on any
    executor derives the same id without a lookup or a global numbering.
    """
    text = F.concat_ws(
        KEY_PART_SEPARATOR, *[F.coalesce(_col(p), F.lit(KEY_NULL_PART)) for p in parts]
    )
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def key64_unless_all_null(*parts) -> Column:
    """``key64`` of the parts, or null when every part is null."""
    cols = [_col(p) for p in parts]
    any_present = cols[0].isNotNull()
    for c in cols[1:]:
        any_present = any_present | c.isNotNull()
    return F.when(any_present, key64(*cols))


def zoneless_time(text, pattern: str) -> Column:
    """Text read by a pattern as a zoneless time; null if it is no real date and time.

    The text is read as UTC and counted from 1970, so hours that the session's
    time zone skips or repeats keep their written value.
    """
    utc = F.try_to_timestamp(F.concat(_col(text), F.lit(" +00:00")), F.lit(pattern + " xxx"))
    return F.timestamp_add("SECOND", F.unix_seconds(utc), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_document_time(c) -> Column:
    """Document time text to a zoneless timestamp.

    The first pattern that reads the whole text as a real calendar date and
    time wins; anything else (30 February, other spellings) gives null.
    """
    c = _col(c)
    return F.coalesce(*[zoneless_time(c, p) for p in DOCUMENT_TIME_PATTERNS])


def truncate_time(unit: str, c) -> Column:
    """Zoneless time truncated to a unit ('hour', 'day', 'week', ...), still zoneless."""
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def currency_codes(c) -> Column:
    """Sorted distinct three-letter codes of a written currency set.

    ``{'EUR'}`` and ``{?EUR?}`` give ``EUR``; ``{'USD', 'EUR'}`` gives
    ``EUR,USD``. A run of upper-case letters longer than three is not a code.
    Null when the text is null or holds no code.
    """
    codes = F.array_sort(
        F.array_distinct(F.regexp_extract_all(_col(c), F.lit(r"(?<![A-Z])([A-Z]{3})(?![A-Z])"), 1))
    )
    return F.when(F.size(codes) > 0, F.array_join(codes, ","))


def quantity_from_text(c) -> Column:
    """Whole-number text (optional sign, digits) to int; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(QUANTITY_SHAPE), c.try_cast("int"))


def money_from_text(c) -> Column:
    """Decimal text (optional sign, digits, optional point and digits) to money."""
    c = _col(c)
    return F.when(c.rlike(MONEY_SHAPE), c.try_cast(MONEY))


def rate_from_text(c) -> Column:
    """Decimal text to a VAT rate such as 0.2300."""
    c = _col(c)
    return F.when(c.rlike(MONEY_SHAPE), c.try_cast(RATE))


def item_label(name, brand, size, separator: str) -> Column:
    """Name, brand and size joined by a separator; null parts drop out."""
    return F.concat_ws(separator, _col(name), _col(brand), _col(size).cast("string"))


def receipt_label(name, brand, size) -> Column:
    return item_label(name, brand, size, "|")


def invoice_label(name, brand, size) -> Column:
    return item_label(name, brand, size, ";")


def _null_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def vendor_address(street, number, city, country) -> Column:
    """Street, number, city and country joined by spaces (no postal code)."""
    return _null_if_empty(
        F.concat_ws(" ", _col(street), _col(number), _col(city), _col(country))
    )


def buyer_address(address, country) -> Column:
    """Multi-line address on one line with ', ', then ', ' and the country."""
    one_line = F.regexp_replace(_col(address), r"\r?\n", ", ")
    return _null_if_empty(F.concat_ws(", ", one_line, _col(country)))


def edifact_safe(c) -> Column:
    """Null to empty text; each EDIFACT delimiter ' + : becomes '?'."""
    return F.translate(F.coalesce(_col(c), F.lit("")), "'+:", "???")


def repair_edifact_time(c) -> Column:
    """Give back the colons the EDIFACT writer turned into '?' in a time."""
    return F.regexp_replace(_col(c), r"(\d{2})\?(\d{2})\?(\d{2})", "$1:$2:$3")


def money_text(c) -> Column:
    """Money as text with exactly two decimals, e.g. ``433.99``."""
    return _col(c).cast(MONEY).cast("string")


def total_text(c) -> Column:
    """Money as short text: trailing zeros dropped but one decimal kept.

    ``6276.00`` gives ``6276.0``, ``6630.75`` stays, ``10.50`` gives ``10.5``.
    """
    s = F.regexp_replace(_col(c).cast(MONEY).cast("string"), r"0+$", "")
    return F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)


def currency_set_text(codes) -> Column:
    """Sorted codes written as a set, e.g. ``{'EUR', 'USD'}``; ``{}`` if none."""
    quoted = F.transform(F.array_sort(_col(codes)), lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("{"), F.array_join(quoted, ", "), F.lit("}"))


def xml_text(c) -> Column:
    """Text escaped for an XML element body; null becomes empty.

    A carriage return is written as a reference, since parsers turn a bare
    one into a line feed.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    s = F.replace(s, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit("\r"), F.lit("&#13;"))
    return F.replace(s, F.lit(">"), F.lit("&gt;"))


def xml_element(tag: str, c) -> Column:
    """``<tag>text</tag>``, or ``<tag />`` for null or empty text."""
    body = xml_text(c)
    return F.when(body == F.lit(""), F.lit(f"<{tag} />")).otherwise(
        F.concat(F.lit(f"<{tag}>"), body, F.lit(f"</{tag}>"))
    )
