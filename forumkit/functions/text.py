"""Text measures and token cleaning on stored (still escaped) comment text."""

from pyspark.sql import Column, functions as F

from forumkit.functions._col import as_col

# Characters that separate tokens in hot-word matching: space, tab, newline, carriage return
# and form feed.
TOKEN_SEPARATOR_CLASS = r"[ \t\n\r\f]"

# Inside a cleaned token every character other than an ASCII letter becomes a space.  Tokens are
# split before that replacement, so the space is part of the token, not a separator.  The
# expressions below use the NUL character for such an in-token space so that the whole text can
# be cleaned and split in one pass with no per-token lambda; hot words are encoded the same way.
IN_TOKEN_SPACE = "\u0000"


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: an emoji counts 2, '&amp;' counts 5, '' counts 0."""
    return F.shiftright(F.octet_length(F.encode(as_col(c), "UTF-16BE")), 1)


def hot_word_tokens(c) -> Column:
    """Tokens of a text with apostrophes deleted: split at separator runs.  May contain empty
    strings, which match nothing; null text gives null.

    For a hot word made of ASCII letters only, a cleaned token equals the word exactly when
    this token does: any other character would have become a space in the cleaned token.  So
    these tokens suffice whenever no hot word holds a space, and need no per-character
    rewriting of the text.
    """
    return F.split(F.replace(as_col(c), F.lit("'"), F.lit("")), TOKEN_SEPARATOR_CLASS + "+")


def cleaned_hot_word_tokens(c) -> Column:
    """Fully cleaned tokens: apostrophes deleted and every other non-letter turned into an
    in-token space (encoded as ``IN_TOKEN_SPACE``).  Needed only for hot words that hold a
    space."""
    cleaned = F.regexp_replace(F.replace(as_col(c), F.lit("'"), F.lit("")),
                               r"[^a-zA-Z \t\n\r\f]", IN_TOKEN_SPACE)
    return F.split(cleaned, TOKEN_SEPARATOR_CLASS + "+")


def hot_word_key(c) -> Column:
    """A hot word encoded like a cleaned token, or null when no cleaned token can equal it.

    A cleaned token holds only ASCII letters and in-token spaces and is never empty, so words
    with other characters ('C++', 'node.js', 'naïve') or the empty word are unmatchable.
    """
    c = as_col(c)
    return F.when(c.rlike(r"^[a-zA-Z ]+$"), F.replace(c, F.lit(" "), F.lit(IN_TOKEN_SPACE)))


def html_unescape(c) -> Column:
    """Decode HTML 4 character references once (named and numeric), on the JVM.

    Null stays null; the reflective call would otherwise return the text 'null'.
    """
    c = as_col(c)
    return F.when(c.isNotNull(), F.call_function(
        "try_reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"), c))
