"""Instants: lenient parsing, snapshot hours and the ISO text of extraction stamps.

Jobs run with the session time zone set to UTC (``snaplake.session.prepare_session``);
partition dates and hours are UTC by definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of digits with an optional sign and fraction: epoch seconds.
EPOCH_SECONDS_TEXT = r"^[+-]?\d+(\.\d+)?$"

# ISO 8601: a date, optionally 'T' or a space and hh:mm[:ss[.fraction]],
# optionally followed by Z or a numeric offset.
ISO_INSTANT_TEXT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)

# Such text with all its parts, which can be cast as it is.
WHOLE_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"

# Upper bound for epoch seconds: 9999-12-31T23:59:59Z.
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(c: Column | str) -> Column:
    """Parse text as an instant, or NULL.

    Digits with optional sign and fraction are epoch seconds and must be
    positive. Otherwise the text must be an ISO 8601 date with an optional
    time and zone; zoneless means UTC. Anything else (``''``, ``bad``,
    ``10:15:00``, a bare year) is NULL. The ISO text is rebuilt with an explicit
    zone before casting, so the result does not depend on the session zone.
    """
    text = _col(c).cast("string")
    seconds = text.try_cast("decimal(38,9)")
    from_epoch = F.when(
        text.rlike(EPOCH_SECONDS_TEXT) & (seconds > 0) & (seconds <= MAX_EPOCH_SECONDS),
        F.timestamp_seconds(seconds.cast("decimal(38,6)")),
    )
    date_part = F.regexp_extract(text, ISO_INSTANT_TEXT, 1)
    hm = F.regexp_extract(text, ISO_INSTANT_TEXT, 2)
    sec = F.regexp_extract(text, ISO_INSTANT_TEXT, 3)
    zone = F.regexp_extract(text, ISO_INSTANT_TEXT, 4)
    canonical = F.concat(
        date_part,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    from_iso = F.when(text.rlike(ISO_INSTANT_TEXT), canonical.try_cast("timestamp"))
    return F.when(text.rlike(WHOLE_INSTANT_TEXT), text.try_cast("timestamp")).otherwise(F.coalesce(from_epoch, from_iso))


def extraction_instant(c: Column | str = "_extracted_at") -> Column:
    """The instant of an ``_extracted_at`` stamp (ISO text ending in ``Z``)."""
    return to_instant(c)


def snapshot_hour(dt: Column | str = "_dt", hour: Column | str = "_hour") -> Column:
    """Start of the UTC hour that a ``_dt``/``_hour`` partition loads into."""
    day = F.to_date(_col(dt), "yyyy-MM-dd")
    return F.make_timestamp(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        _col(hour).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def iso_instant_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]Z`` in UTC; the fraction is left out when zero."""
    ts = _col(ts)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
        F.lit("Z"),
    )
