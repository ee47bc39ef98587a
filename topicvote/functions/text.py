"""Text cleaning as Spark column expressions.

The classifier sees a post through ``clean_text``: normalise, strip markup,
tokenize, in that order.  Each step is a built-in expression (regular
expressions, ``replace``, ``split``), so cleaning runs inside the JVM and
needs no Python worker.  Regular expressions are Java's: ``\\S`` and ``\\s``
are ASCII-only, ``\\p{L}`` and ``\\p{N}`` are the Unicode letter and number
categories, and ``\\z`` anchors at the very end (``$`` would also match before
a final line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation marks  !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~  as ranges.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

# HTML entities decoded after tags are removed, in order; '&amp;' comes last
# so that '&amp;lt;' decodes once, to '&lt;'.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replace(s: Column, search: str, repl: str) -> Column:
    return F.replace(s, F.lit(search), F.lit(repl))


def normalize_text(text) -> Column:
    """Lower-case, delete URLs, blank out 'via', spell out '$'.

    'http' and the longest run of non-whitespace after it is deleted, also
    inside a word; every substring 'via' becomes one space ('aviation' ->
    'a tion'); every '$' becomes 'dollar'.  Null stays null.
    """
    s = F.lower(_col(text))
    s = F.regexp_replace(s, r"http\S*", "")
    s = _replace(s, "via", " ")
    return _replace(s, "$", "dollar")


def strip_markup(text) -> Column:
    """Delete tags ('<' ... '>' without nested brackets), then decode entities."""
    s = F.regexp_replace(_col(text), r"<[^<>]*>", "")
    for entity, char in HTML_ENTITIES:
        s = _replace(s, entity, char)
    return s


def tokenize(text) -> Column:
    """Split text into word tokens; never returns an empty list.

    Punctuation is deleted, the text is split on the space character only,
    tokens made only of digits are dropped, every other character that is not
    a letter or a digit is deleted from each token, empty tokens are dropped,
    and no token at all gives ``[""]``.  Null counts as the empty string.

    The per-token steps are written as whole-string rewrites, which keeps them
    in generated code: an all-digit token is a digit run with a space or an
    end on both sides.
    """
    s = F.regexp_replace(F.coalesce(_col(text), F.lit("")), ASCII_PUNCTUATION, "")
    s = F.regexp_replace(s, r"(?<![^ ])\p{Nd}+(?![^ ])", "")
    s = F.regexp_replace(s, r"[^\p{L}\p{N} ]", "")
    # split("") gives [""], the required result for an empty post.
    return F.split(F.trim(s), " +")


def clean_text(text) -> Column:
    """The full cleaning the classifier applies: normalise, strip markup, tokenize."""
    return tokenize(strip_markup(normalize_text(F.coalesce(_col(text), F.lit("")))))


def ascii_replace(text) -> Column:
    """Replace every code point above U+007F by one '?'; null stays null."""
    return F.regexp_replace(_col(text), r"[^\x00-\x7F]", "?")


def strip_bytes_prefix(text) -> Column:
    """Drop the two leading characters of a bytes literal: 'b' and the quote."""
    t = _col(text)
    return t.substr(F.lit(3), F.length(t))


def scrub_social_text(text) -> Column:
    """The alternative scrubber for social text (off by default in the pipeline).

    Case-sensitive, in order: repost marks 'RT @user:', '&amp', '#', URLs,
    mentions, non-ASCII code points, apostrophes, commas between digits;
    finally '$' becomes ' dollarsign '.
    """
    s = F.regexp_replace(_col(text), r"RT @\w+\s?:", "")
    s = _replace(s, "&amp", "")
    s = _replace(s, "#", "")
    s = F.regexp_replace(s, r"http\S+", "")
    s = F.regexp_replace(s, r"@\w+\s?", "")
    s = F.regexp_replace(s, r"[^\x00-\x7F]", "")
    s = _replace(s, "'", "")
    s = F.regexp_replace(s, r"(?<=\d),(?=\d)", "")
    return _replace(s, "$", " dollarsign ")


def bytes_literal(text) -> Column:
    """Write ASCII text as a Python 3 bytes literal: b, a quote, the body, the quote.

    The quote is ' unless the text holds ' and no ", then it is ".  In the body
    a backslash is doubled, the chosen quote is escaped, tab, line feed and
    carriage return become \\t, \\n, \\r, and other control characters and DEL
    become \\xNN in lower-case hex.  Non-ASCII code points become '?' first.
    """
    t = ascii_replace(text)
    use_double = t.contains("'") & ~t.contains('"')
    body = _replace(t, "\\", "\\\\")
    body = F.when(use_double, _replace(body, '"', '\\"')).otherwise(_replace(body, "'", "\\'"))
    body = _replace(_replace(_replace(body, "\t", "\\t"), "\n", "\\n"), "\r", "\\r")
    body = _escape_controls(body)
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    return F.when(t.isNull(), F.lit(None)).otherwise(F.concat(F.lit("b"), quote, body, quote))


# Control characters other than tab, LF and CR, plus DEL, written as \xNN.
_CONTROL_CODES = [c for c in range(32) if c not in (9, 10, 13)] + [127]


def _escape_controls(body: Column) -> Column:
    # Control characters are rare; a guarded replace chain keeps common rows cheap.
    escaped = body
    for code in _CONTROL_CODES:
        escaped = _replace(escaped, chr(code), "\\x%02x" % code)
    return F.when(body.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"), escaped).otherwise(body)
