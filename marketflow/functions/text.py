"""Cleaning of ticker symbols and coin names, and the identity check on them.

Every function here returns a ``Column`` built from Spark's own expressions, so
the cleaning runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.isspace`` treats as white space, written as a
# Java regular-expression character class: tab, line feed, vertical tab, form
# feed, carriage return, the four information separators U+001C-U+001F, space,
# NEL, no-break space, Ogham space mark, the spaces U+2000-U+200A, the line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.  Spark's ``trim`` only removes U+0020, so it is not enough.
EDGE_WHITESPACE = (
    "\\t\\n\\u000B\\f\\r\\u001C-\\u001F \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
_EDGES = f"\\A[{EDGE_WHITESPACE}]+|[{EDGE_WHITESPACE}]+\\z"

SYMBOL_MAX = 20
NAME_MAX = 200


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space stays."""
    return F.regexp_replace(c, _EDGES, "")


def canonical_symbol(c: Column) -> Column:
    """Strip the edges, then apply full Unicode upper-casing ('ß' becomes 'SS')."""
    return F.upper(strip_edges(c))


def canonical_name(c: Column) -> Column:
    """Strip the edges and keep the case."""
    return strip_edges(c)


def _json_reason(v: Column) -> Column:
    text = F.to_json(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("missing"))
        .when(~text.startswith('"'), F.lit("not_text"))
        .when(F.try_variant_get(v, "$", "string") == "", F.lit("empty"))
    )


def identity_reason_json(symbol_v: Column, name_v: Column) -> Column:
    """Why a JSON record lacks a usable identity, or null when it has one.

    ``symbol_v`` and ``name_v`` are the record's fields as variants (null when
    absent).  'missing' for absent or JSON null, 'not_text' for any other
    non-string value, 'empty' for the empty string before stripping.  The
    symbol is checked first.  A blank such as ' ' passes and later becomes ''.
    """
    return F.coalesce(_json_reason(symbol_v), _json_reason(name_v))


def _text_reason(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("missing")).when(c == "", F.lit("empty"))


def identity_reason_text(symbol: Column, name: Column) -> Column:
    """The same check for feeds whose fields are all text (CSV)."""
    return F.coalesce(_text_reason(symbol), _text_reason(name))


def length_violation(symbol: Column, name: Column) -> Column:
    """True when a cleaned symbol or name is longer than its column allows."""
    return (F.length(symbol) > SYMBOL_MAX) | (F.length(name) > NAME_MAX)
