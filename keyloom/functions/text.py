"""Column expressions over text: blanks, partial dates, tokens and search terms.

Every function returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation with no Python on the row path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space in text values: space, tab, newline,
# vertical tab, form feed, carriage return, U+001C to U+001F, and the Unicode
# space, line and paragraph separators except the no-break spaces U+00A0,
# U+2007 and U+202F. This is the set Java's Character.isWhitespace accepts.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

# Separators of message tokens: runs of space, tab, newline, carriage return,
# form feed and vertical tab. A no-break space does not split.
TOKEN_SEPARATOR = r"[ \t\n\r\f\x0B]+"

# A search term is a maximal run of Unicode letters, combining marks and
# decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Shapes of partial dates, anchored at both ends of the text (\z, so a
# trailing newline never matches).
YEAR_PATTERN = r"\A[0-9]{4}\z"
YEAR_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}\z"
FULL_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text (see ``WHITESPACE_CLASS``)."""
    c = _col(c)
    return c.isNull() | c.rlike(r"\A" + WHITESPACE_CLASS + r"*\z")


def is_not_blank(c) -> Column:
    """Negation of :func:`is_blank`; never null."""
    return ~is_blank(c)


def spelling_key(c) -> Column:
    """Text without white space at its ends and in lower case: equal for values that
    differ only by case or padding."""
    return F.lower(F.regexp_replace(
        _col(c), r"\A" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + r"+\z", ""))


def matches(c, pattern: str) -> Column:
    """Regex test that is false, not null, for a null value."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def fill_blank(c, default: str = "Unknown") -> Column:
    """Replace a blank value with ``default``; other values are kept untrimmed."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def pad_partial_date(c) -> Column:
    """Pad ``yyyy`` with ``-01-01`` and ``yyyy-MM`` with ``-01``; leave anything else.

    The padding is textual, with no calendar check: ``1970-13`` becomes
    ``1970-13-01``.
    """
    c = _col(c)
    return (
        F.when(c.rlike(YEAR_PATTERN), F.concat(c, F.lit("-01-01")))
        .when(c.rlike(YEAR_MONTH_PATTERN), F.concat(c, F.lit("-01")))
        .otherwise(c)
    )


def date_shape(c) -> Column:
    """Classify a partial-date text: null, blank, year, year_month, full_date or other."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_blank(c), F.lit("blank"))
        .when(c.rlike(YEAR_PATTERN), F.lit("year"))
        .when(c.rlike(YEAR_MONTH_PATTERN), F.lit("year_month"))
        .when(c.rlike(FULL_DATE_PATTERN), F.lit("full_date"))
        .otherwise(F.lit("other"))
    )


def tokenize(c) -> Column:
    """Lower-case a text and split it into tokens; punctuation stays attached.

    Empty tokens (from leading separators) are dropped; a null text gives null,
    which explodes to no rows.
    """
    parts = F.split(F.lower(_col(c)), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != F.lit(""))


def terms(c) -> Column:
    """Search terms of a text: maximal letter/mark/digit runs, case kept."""
    return F.regexp_extract_all(_col(c), F.lit(TERM_PATTERN), 0)


def parse_list_literal(c) -> Column:
    """Items of a list written as ``['a', 'b']``, with ``''`` as an escaped quote.

    ``['Rock ''n'' Roll', 'Folk, World']`` gives ``Rock 'n' Roll`` and
    ``Folk, World``. A null text gives null.
    """
    quoted = F.regexp_extract_all(_col(c), F.lit(r"'((?:[^']|'')*)'"), 1)
    return F.transform(quoted, lambda s: F.regexp_replace(s, "''", "'"))


def as_set(c) -> Column:
    """A list read as a set: distinct elements in ascending order; null gives empty."""
    return F.array_sort(F.array_distinct(F.coalesce(_col(c), F.array().cast("array<string>"))))
