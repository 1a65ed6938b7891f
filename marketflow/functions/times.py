"""Event-time parsing and zone-less ISO rendering, independent of the session time zone.

Parsed values are built with ``try_make_timestamp`` and an explicit zone, and
rendered with integer arithmetic on epoch microseconds, so neither the session
nor the machine time zone can change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketflow.functions.numbers import JSON_NUMBER

# ISO 8601 as accepted: a date, optionally 'T' or one space and HH:MM with
# optional :SS and 1-6 fraction digits, optionally 'Z' or an offset +-HH:MM.
ISO_TIME = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
# The compact form YYYYMMDDTHHMMSS.
COMPACT_TIME = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$"

# Seconds since 1970 of 0001-01-01T00:00:00Z and of 10000-01-01T00:00:00Z.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800

MICROS_PER_SECOND = 1_000_000


# Every accepted spelling is rewritten to this one before a single strict parse.
CANONICAL_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSS]]XXX"


def _iso_text_to_timestamp(s: Column) -> Column:
    """Accepted ISO text to an instant: gate by pattern, rewrite to one form, parse once.

    The compact form gets its separators, a space becomes 'T', a bare date
    becomes midnight and zone-less text gets 'Z', so the parse never depends
    on the session time zone.  The strict parser rejects impossible dates,
    hour 24, second 60, year 0 and offsets beyond 18 hours.
    """
    iso = F.coalesce(s.rlike(ISO_TIME), F.lit(False))
    compact = F.coalesce(s.rlike(COMPACT_TIME), F.lit(False))
    t = F.when(compact, F.regexp_replace(s, COMPACT_TIME, "$1-$2-$3T$4:$5:$6")).otherwise(s)
    t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    t = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00"))).otherwise(t)
    t = F.when(t.rlike(r"(Z|[+-]\d{2}:\d{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(iso | compact, F.try_to_timestamp(t, F.lit(CANONICAL_PATTERN)))


def _epoch_text_to_timestamp(number_text: Column) -> Column:
    seconds = number_text.try_cast(DecimalType(38, 6))
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds < F.lit(END_EPOCH_SECONDS))
    micros = (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return F.when(in_range, F.timestamp_micros(micros))


def parse_event_time(v: Column) -> Column:
    """A record's last-updated JSON value as a UTC instant, or null.

    A JSON number is seconds since 1970-01-01 UTC (fractions kept to the
    microsecond; out of years 1-9999, such as millisecond epochs, gives null).
    A string must be ISO 8601 as in ``ISO_TIME`` or ``COMPACT_TIME``; zone-less
    text is UTC.  Epoch digits as text, bare years, week dates, padded text,
    impossible dates, booleans, objects and null all give null.
    """
    rendered = F.to_json(v)
    return F.when(
        rendered.startswith('"'), _iso_text_to_timestamp(F.try_variant_get(v, "$", "string"))
    ).when(rendered.rlike(JSON_NUMBER), _epoch_text_to_timestamp(rendered))


def fill_timestamp(event_ts: Column, batch_ts: Column) -> Column:
    """The time a fact is stored under: its event time, else the run's clock."""
    return F.coalesce(event_ts, batch_ts)


def iso_text(ts: Column) -> Column:
    """Zone-less ISO text in UTC: 'YYYY-MM-DDTHH:MM:SS', then '.ffffff' if not zero."""
    micros = F.unix_micros(ts)
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / F.lit(86400)).cast("bigint")
    of_day = seconds - days * F.lit(86400)
    clock = F.format_string(
        "T%02d:%02d:%02d",
        F.floor(of_day / 3600).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    text = F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), clock)
    return F.when(
        ts.isNotNull(),
        F.when(fraction == 0, text).otherwise(
            F.concat(text, F.format_string(".%06d", fraction))
        ),
    )


def add_micros(ts: Column, micros: Column) -> Column:
    """``ts`` moved forward by a number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)



def utc_from_micros(us: int | None):
    """Microseconds since 1970 as an aware UTC datetime, exactly; None stays None.

    Values brought to the driver travel as epoch microseconds so that no
    machine time zone is involved on the way back into a plan.
    """
    from datetime import datetime, timedelta, timezone

    if us is None:
        return None
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(us))
