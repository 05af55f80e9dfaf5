"""Calendar fields derived from epoch seconds, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofweek, expr, month, year

SECONDS_PER_DAY = 86_400

# Epoch-second bounds for the years 1 to 9999. Timestamps outside this range produce null calendar fields.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def _valid_timestamp_sql(ts_col: str) -> str:
    return f"if({ts_col} >= {_MIN_EPOCH_SECONDS} AND {ts_col} <= {_MAX_EPOCH_SECONDS}, {ts_col}, NULL)"


def utc_date(ts_col: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(
        f"date_from_unix_date(int(floor({_valid_timestamp_sql(ts_col)} / {SECONDS_PER_DAY})))"
    )


def calendar_fields(ts_col: str) -> dict[str, Column]:
    """Return timestamp, year, month, day of week (1 is Sunday) and hour expressions, keyed by column name."""
    date = utc_date(ts_col)
    return {
        "event_ts": expr(f"timestamp_seconds({_valid_timestamp_sql(ts_col)})"),
        "event_year": year(date),
        "event_month": month(date),
        "event_day_of_week": dayofweek(date),
        "event_hour": expr(
            f"int(pmod({_valid_timestamp_sql(ts_col)}, {SECONDS_PER_DAY}) div 3600)"
        ),
    }
