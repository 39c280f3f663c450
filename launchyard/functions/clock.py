"""SQL expressions for arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc` and casts to `timestamp` apply the session time zone and shift times that fall in a
daylight-saving gap, so these expressions use intervals and calendar fields instead.
"""

from __future__ import annotations

_MICROS_PER_SECOND = 1_000_000


def ceil_to_second(timestamp: str) -> str:
    """Round a timestamp up to a whole second, leaving whole seconds unchanged."""
    micros = f"CAST(extract(SECOND FROM {timestamp}) * {_MICROS_PER_SECOND} AS int)"
    return (
        f"timestampadd(MICROSECOND, pmod(-{micros}, {_MICROS_PER_SECOND}), {timestamp})"
    )


def start_of_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS date) AS timestamp_ntz))"


def seconds_between(start: str, end: str) -> str:
    """Compute `end` minus `start` in fractional seconds."""
    return f"CAST(CAST({end} - {start} AS decimal(18, 6)) AS double)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    since_epoch = f"unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch}"
