"""Loose numeric text to fixed-scale decimals, and decimals back to floats for display."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketflow.functions.text import strip_edges

# A plain decimal as accepted after commas are dropped and edges trimmed:
# optional sign, digits with an optional point (or a point and digits), and an
# optional exponent.  NaN, Infinity, underscores and currency signs do not match.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A JSON number as Spark renders one from a variant.
JSON_NUMBER = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?$"


@dataclass(frozen=True)
class Measure:
    """A stored measure: its column name and decimal shape."""

    column: str
    precision: int
    scale: int

    @property
    def dtype(self) -> DecimalType:
        return DecimalType(self.precision, self.scale)


PRICE = Measure("price_usd", 20, 8)
MARKET_CAP = Measure("market_cap_usd", 20, 2)
VOLUME = Measure("volume_24h_usd", 20, 2)
CHANGE = Measure("price_change_24h", 10, 4)
MEASURES = (PRICE, MARKET_CAP, VOLUME, CHANGE)


def decimal_text_from_variant(v: Column) -> Column:
    """The text to parse from a JSON value: a string's contents or a number's digits.

    Booleans, objects, arrays, JSON null and absent values give null.
    """
    rendered = F.to_json(v)
    return F.when(
        rendered.startswith('"'), decimal_text_from_string(F.try_variant_get(v, "$", "string"))
    ).when(rendered.rlike(JSON_NUMBER), rendered)


def decimal_text_from_string(s: Column) -> Column:
    """Drop every comma and trim the edges, as the loose parser does for text."""
    return strip_edges(F.regexp_replace(s, ",", ""))


def parse_decimal(text: Column, measure: Measure) -> tuple[Column, Column]:
    """Parse cleaned text into ``measure``'s decimal type.

    Returns ``(value, overflow)``.  The value is rounded half away from zero to
    the measure's scale; junk gives a null value and ``overflow`` false; a valid
    number whose integer part is too long gives a null value and ``overflow``
    true.  A first cast to 38 digits catches huge exponents, the second to the
    measure's own precision catches values that only just do not fit.
    """
    valid = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    wide = text.try_cast(DecimalType(38, measure.scale))
    narrow = wide.try_cast(measure.dtype)
    value = F.when(valid, narrow)
    overflow = valid & narrow.isNull()
    return value, overflow


def render_price(c: Column) -> Column:
    """A stored price as a double; zero and negative prices are shown as they are."""
    return c.cast("double")


def render_optional(c: Column) -> Column:
    """A stored cap, volume or change as a double; zero is shown as null."""
    return F.nullif(c, F.lit(0)).cast("double")
