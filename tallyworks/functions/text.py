"""String validation and cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in exported data.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Matches anything except Unicode letters, numbers, whitespace and _.,?! characters. The classes are explicit
# because Java's \w and \s are either ASCII-only or also match combining marks.
SYMBOLS_PATTERN = r"[^\p{L}\p{N}\p{Z}\x09-\x0D\x1C-\x1F\x85_.,?!]+"

# Characters that are not allowed in XML 1.0.
INVALID_XML_PATTERN = (
    r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]+"
)


def null_if_missing(text: Column) -> Column:
    """Replace exact matches of ``NULL_MARKERS`` with null. Whitespace is not trimmed."""
    # ``isin`` generates code for each marker, which becomes too large to compile on wide tables.
    markers = F.split(F.lit(",".join(NULL_MARKERS)), ",")
    return F.when(
        (F.octet_length(text) > max(map(len, NULL_MARKERS)))
        | ~F.array_contains(markers, text),
        text,
    )


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_symbols(text: Column) -> Column:
    """Remove emoji, combining marks and all punctuation except ``_.,?!``."""
    return F.regexp_replace(text, SYMBOLS_PATTERN, "")


def strip_invalid_xml_chars(text: Column) -> Column:
    """Remove characters that are not allowed in XML 1.0."""
    return F.regexp_replace(text, INVALID_XML_PATTERN, "")


def utf16_length(text: Column) -> Column:
    """Count UTF-16 code units, as JavaScript and document stores do. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def row_digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest of the columns for comparing large rows. Null is distinct from any string."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
