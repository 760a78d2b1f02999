"""Strict integer conversion of exported text: optional sign and decimal digits, in range."""

from pyspark.sql import Column, functions as F

from forumkit.functions._col import as_col

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def strict_int(c, type_name: str = "int") -> Column:
    """The integer the text spells, or null for anything else ('12.5', '1e3', ' 7', overflow)."""
    c = as_col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def strict_long(c) -> Column:
    return strict_int(c, "bigint")
