"""Column expressions that clean and parse text cells.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none goes through Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a value: the Unicode white-space
# characters, as code points - tab, line feed, vertical tab, form feed,
# carriage return, the information separators 1C-1F, space, next line,
# no-break space, Ogham space mark, the en quad to hair space range
# 2000-200A, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.  Spark's one-argument
# ``trim`` removes only the plain space.
WHITESPACE_CODE_POINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Anything else, including
# currency signs, thousands separators, NaN, Infinity and Java suffixes such
# as ``1d``, is not a number.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Words accepted as a true or false flag, compared after trimming and
# lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    A plain character trim, not a regular expression, so it stays cheap in
    generated code.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def normalize_text(col: Column) -> Column:
    """Lower-case by Unicode rules and strip outer white space; null stays null."""
    return F.lower(strip_whitespace(col))


def null_if_token(col: Column, tokens: list[str]) -> Column:
    """Null when the cell equals one of ``tokens`` exactly, else the cell."""
    return F.when(~col.isin(tokens), col)


def parse_decimal_number(col: Column) -> Column:
    """Parse text as a double; text that is not a plain decimal number is null."""
    def parse(text: Column) -> Column:
        return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))

    # Most numbers have no white space around them and needn't be trimmed.
    return F.coalesce(parse(col), parse(strip_whitespace(col)))


def parse_iso_date(col: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; any other text, or a day that
    does not exist, is null instead of failing the job."""
    def parse(text: Column) -> Column:
        # Spark's cast reads this shape several times faster than a format pattern.
        date = text.try_cast("date") if fmt == "yyyy-MM-dd" else F.try_to_date(text, fmt)
        return F.when(text.rlike(ISO_DATE_SHAPE), date)

    return F.coalesce(parse(col), parse(strip_whitespace(col)))


def parse_flag(col: Column) -> Column:
    """Parse a yes/no flag; unknown text is null."""
    word = F.lower(strip_whitespace(col))
    return (F.when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False)))


def null_count(cols: list[str]) -> Column:
    """Number of nulls among ``cols`` in a row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def any_null(cols: list[str]) -> Column:
    """True when at least one of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond
