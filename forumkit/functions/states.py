"""US state labels of free-text locations."""

from pyspark.sql import Column, functions as F

from forumkit.functions._col import as_col

# The 50 state codes as the forum's historical state job lists them: SF stands where SD belongs
# and DC is absent.  Kept as the default so counts stay comparable with earlier reports.
HISTORICAL_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
    "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SF", "TN", "TX", "UT", "VT",
    "VA", "WA", "WV", "WI", "WY",
)

# The corrected list: the 50 USPS state codes (SD, not SF) plus DC.
CORRECTED_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
    "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT",
    "VA", "WA", "WV", "WI", "WY", "DC",
)

NULL_OR_EMPTY = "NullOrEmpty"
UNKNOWN = "Unknown"


def state_pattern(codes=HISTORICAL_STATE_CODES) -> str:
    """Regex whose leftmost match is the first white-space-delimited token equal to a code.
    White space follows Unicode, and consecutive white space gives empty tokens, which are
    never codes."""
    if not codes or not all(c.isalnum() for c in codes):
        raise ValueError("state codes must be non-empty alphanumeric strings")
    return r"(?U)(?<!\S)(" + "|".join(codes) + r")(?!\S)"


def state_label(location, codes=HISTORICAL_STATE_CODES) -> Column:
    """'NullOrEmpty' for a null or empty location; else the first upper-cased token that is a
    code; else 'Unknown'.  Punctuation is not stripped, so 'CA,' is not a code and the word
    'de' is DE."""
    loc = as_col(location)
    found = F.regexp_extract(F.upper(loc), state_pattern(codes), 1)
    return (F.when(loc.isNull() | (loc == ""), F.lit(NULL_OR_EMPTY))
            .when(found != "", found)
            .otherwise(F.lit(UNKNOWN)))
