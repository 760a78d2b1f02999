"""Attributes of one-record-per-line XML export rows, read with regular expressions.

A line is a record when, after optional white space, it starts with ``<row`` and white space.
Attributes are ``Name="value"`` pairs, the name made of characters other than space, '=' and
'"'.  Values stay escaped, an empty value is kept as '' and a repeated name keeps its last value.
"""

from pyspark.sql import Column, functions as F

from forumkit.functions._col import as_col

ROW_LINE_PATTERN = r"^\s*<row\s"
ATTRIBUTE_PATTERN = r'([^ ="]+)="([^"]*)"'


def is_row_line(c) -> Column:
    return as_col(c).rlike(ROW_LINE_PATTERN)


def attr_names(c) -> Column:
    return F.regexp_extract_all(as_col(c), F.lit(ATTRIBUTE_PATTERN), 1)


def attr_values(c) -> Column:
    return F.regexp_extract_all(as_col(c), F.lit(ATTRIBUTE_PATTERN), 2)


def _last_index(names: Column, name) -> Column:
    # 1-based position of the last occurrence; size + 1 (out of range) when absent.
    return (F.size(names) - F.array_position(F.reverse(names), name) + 1).cast("int")


def attr_value(names: Column, values: Column, name: str) -> Column:
    """Value of attribute ``name`` (its last occurrence), or null when absent."""
    return F.try_element_at(values, _last_index(names, F.lit(name)))


def attr_map(names: Column, values: Column) -> Column:
    """Map from attribute name to value.  Lines with a repeated name (rare) take the slower
    path that keeps each name's last value."""
    distinct_names = F.array_distinct(names)
    last_values = F.transform(distinct_names, lambda n: F.element_at(values, _last_index(names, n)))
    return (F.when(F.size(names) == F.size(distinct_names), F.map_from_arrays(names, values))
            .otherwise(F.map_from_arrays(distinct_names, last_values)))
