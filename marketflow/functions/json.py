"""Reading values out of JSON held as variants, and writing records as JSON text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.numbers import JSON_NUMBER

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def field(v: Column, path: str) -> Column:
    """The value at a ``$``-path as a variant; null if any level is missing."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Spark's type name for a variant value: 'STRING', 'BIGINT', 'OBJECT<...>', ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return kind(v).startswith("OBJECT<")


def is_nonempty_object(v: Column) -> Column:
    return is_object(v) & (kind(v) != "OBJECT<>")


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null (numbers are not cast)."""
    sub = field(v, path)
    return F.when(kind(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def integer_field(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON integer, else null."""
    sub = field(v, path)
    return F.when(kind(sub).isin(*_INTEGER_KINDS), F.try_variant_get(sub, "$", "bigint"))


def boolean_field(v: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON boolean, else null."""
    sub = field(v, path)
    return F.when(kind(sub) == "BOOLEAN", F.try_variant_get(sub, "$", "boolean"))


def scalar_text(v: Column, path: str, text: Column | None = None) -> Column:
    """A leaf value as text: a string's contents, a number's digits, true or false.

    Null when the path is missing at any level, passes through a non-object,
    or ends at null, an object or an array.  Numbers are rendered from the
    variant's own decimal, so they are never rounded through a double; given
    the JSON ``text`` the variant was parsed from, they keep their written form
    as well (trailing zeros, exponent), see ``written_number``.
    """
    sub = field(v, path)
    rendered = F.to_json(sub)
    number = rendered
    if text is not None:
        number = F.coalesce(written_number(text, path, sub), rendered)
    return (
        F.when(rendered.startswith('"'), F.try_variant_get(sub, "$", "string"))
        .when(rendered.isin("true", "false"), rendered)
        .when(rendered.rlike(JSON_NUMBER), number)
    )


# A JSON number token, as it may be written.
_NUMBER_TOKEN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"


def written_number(text: Column, path: str, value: Column) -> Column:
    """The number at ``path`` exactly as written in the JSON ``text``.

    A variant keeps a number's value, not its spelling (``-1.0`` comes back as
    ``-1``).  The candidates are the number tokens written after the path's
    last key, inside the objects before it; the first one equal in value to the parsed ``value`` is the
    written form.  Null when none is (the caller then falls back to the value).
    """
    *parents, key = map(re.escape, path.removeprefix("$.").split("."))
    if parents:  # only what comes after the objects that the path goes through
        inside = r"[\s\S]*?".join(rf'"{p}"\s*:\s*\{{' for p in parents)
        text = F.regexp_extract(text, rf"{inside}([\s\S]*)", 1)
    tokens = F.regexp_extract_all(text, F.lit(rf'"{key}"\s*:\s*({_NUMBER_TOKEN})'), F.lit(1))
    target = F.try_variant_get(value, "$", "double")
    same = F.filter(tokens, lambda t: t.try_cast("double") == target)
    return F.get(same, 0)


def _json_scalar(s: Column) -> Column:
    """A string as a JSON string literal, or ``null``, escaped by Spark's JSON writer."""
    one = F.to_json(F.array(s))
    return F.substring(one, F.lit(2), F.length(one) - F.lit(2))


def object_text(keys: Column, values: Column) -> Column:
    """A JSON object from parallel arrays of keys and string values, in key order.

    Null values are written as ``null`` and their keys kept.  Values beyond
    the last key are left out; keys beyond the last value get null.
    """
    pairs = F.transform(
        keys,
        lambda k, i: F.concat(_json_scalar(k), F.lit(":"), _json_scalar(F.get(values, i))),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def state_keys(text: Column) -> Column:
    """Sorted top-level keys of a JSON object held as text.

    Null when the text is null, empty, blank, malformed or not an object;
    ``'{}'`` gives an empty list.
    """
    v = F.try_parse_json(text)
    return F.when(is_object(v), F.sort_array(F.json_object_keys(text)))


def state_integer(text: Column, key: str) -> Column:
    """An integer member of a JSON object held as text, else null."""
    v = F.try_parse_json(text)
    return F.when(is_object(v), integer_field(v, f"$.{key}"))
