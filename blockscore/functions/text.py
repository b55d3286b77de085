"""Reading numbers and checking presence in raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and digits, surrounding white space allowed.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction) and an optional exponent. NaN, Infinity and type suffixes are not numbers.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a field holds something: not NULL and not the empty string.

    A value of only spaces counts as present (nothing is trimmed)."""
    c = col(c)
    return c.isNotNull() & (F.length(c) > 0)


def all_present(names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & present(n)
    return cond


def _bare(c: Column, first: str, without: str) -> Column:
    """True for text from a character between ``first`` and 9 to a digit, with none of ``without``.

    If such text can be cast to a number, it has that number's pattern. Most fields are like
    this, and comparing characters takes a fraction of the time of a pattern."""
    bare = F.substring(c, 1, 1).between(first, "9") & F.substring(c, -1, 1).between("0", "9")
    for character in without:
        bare = bare & ~F.contains(c, F.lit(character))
    return bare


def read_int(c: str | Column) -> Column:
    """The text as a 32-bit integer, or NULL if it is not one."""
    c = col(c)
    return F.when(_bare(c, "0", ".") | c.rlike(INT_PATTERN), c.try_cast("int"))


def read_double(c: str | Column) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    c = col(c)
    # Casts also take hexadecimal numbers, which have an x.
    return F.when(_bare(c, "-", "xX") | c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def year_suffix(c: str | Column) -> Column:
    """The text after the last '/' read as an integer (the year of M/D/Y dates)."""
    return read_int(F.substring_index(col(c), "/", -1))


def block_of_bbl(c: str | Column) -> Column:
    """Block key of a BBL: its first six characters as an integer."""
    return read_int(F.substring(col(c), 1, 6))


def borough_of_block(c: str | Column) -> Column:
    """Borough of a block key: the first digit of the key as written."""
    return F.substring(col(c).cast("string"), 1, 1).try_cast("int")


def strip(c: str | Column) -> Column:
    """Text without surrounding white space, tabs and line breaks included."""
    return F.btrim(c, F.lit(" \t\n\r\x0b\x0c"))
