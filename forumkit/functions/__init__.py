"""Column expressions shared by the operators; all are built-in Spark expressions."""

from forumkit.functions.dates import DUMP_DATE_PATTERN, dump_instant, render_report_date
from forumkit.functions.numbers import strict_int, strict_long
from forumkit.functions.text import (hot_word_key, hot_word_tokens, html_unescape,
                                     utf16_length)
from forumkit.functions.xml import (attr_map, attr_names, attr_value, attr_values,
                                    is_row_line)
from forumkit.functions.states import (CORRECTED_STATE_CODES, HISTORICAL_STATE_CODES,
                                       state_label)

__all__ = [
    "DUMP_DATE_PATTERN", "dump_instant", "render_report_date", "strict_int", "strict_long",
    "hot_word_key", "hot_word_tokens", "html_unescape", "utf16_length", "attr_map",
    "attr_names", "attr_value", "attr_values", "is_row_line", "CORRECTED_STATE_CODES",
    "HISTORICAL_STATE_CODES", "state_label",
]
