"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Values are never converted to timezone-aware timestamps, so results do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, lit, make_dt_interval, trunc

from tablewright.errors import DeclarationError
from tablewright.functions.expressions import Expression, as_column, classify

GRANULARITIES = ("hour", "day", "week", "month", "quarter", "year")


def require_granularity(granularity: str) -> None:
    """Raise `DeclarationError` if the granularity is not in `GRANULARITIES`."""
    if granularity not in GRANULARITIES:
        raise DeclarationError(
            f"unknown granularity {granularity!r}; choose from {GRANULARITIES}"
        )


def nests_in(finer: str, coarser: str) -> bool:
    """Check whether every `finer` period falls within one `coarser` period. Weeks can span month boundaries."""
    if finer == "week":
        return coarser == "week"
    return GRANULARITIES.index(finer) <= GRANULARITIES.index(coarser)


def truncate_datetime(timestamp: datetime, granularity: str) -> datetime:
    """Truncate a Python datetime to the start of its period, as `period_start` does for columns."""
    require_granularity(granularity)
    midnight = datetime(timestamp.year, timestamp.month, timestamp.day)
    period_starts = {
        "hour": midnight.replace(hour=timestamp.hour),
        "day": midnight,
        "week": midnight - timedelta(days=timestamp.weekday()),
        "month": midnight.replace(day=1),
        "quarter": midnight.replace(
            month=timestamp.month - (timestamp.month - 1) % 3, day=1
        ),
        "year": midnight.replace(month=1, day=1),
    }
    return period_starts[granularity]


def timestamp_literal(value: datetime | date) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike `F.lit`, this avoids the JVM's time zone and Julian calendar conversions."""
    return lit(day.isoformat()).cast("date")


def period_start(timestamp: Expression, granularity: str) -> Column:
    """Truncate `timestamp` to the start of its calendar period. Weeks start on Monday."""
    require_granularity(granularity)
    if granularity == "hour":
        return period_start(timestamp, "day") + make_dt_interval(
            hours=hour(as_column(timestamp))
        )
    return period_start_date(timestamp, granularity).cast("timestamp_ntz")


def period_start_date(timestamp: Expression, granularity: str = "day") -> Column:
    """Return the start date of the day, week, month, quarter or year containing `timestamp`."""
    require_granularity(granularity)
    if granularity == "hour":
        raise DeclarationError("an hour cannot be named by a date; use period_start")
    day = as_column(timestamp).cast("date")
    return day if granularity == "day" else trunc(day, granularity)


def period_interval(granularity: str) -> Column:
    """Return an interval of one period, which can be added to a period start."""
    require_granularity(granularity)
    return expr(
        "INTERVAL 3 MONTH" if granularity == "quarter" else f"INTERVAL 1 {granularity}"
    )


def seconds_between(start: Expression, end: Expression) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def delay_class(
    event_time: Expression,
    arrival_time: Expression,
    grace_period: timedelta,
    late_limit: timedelta,
) -> Column:
    """Classify arrival delay as `on_time` within `grace_period`, `late` within `late_limit`, or `very_late`.

    A row that arrived before its event time is `early`. If either timestamp is null, the result is `unknown`.
    """
    delay = as_column(arrival_time) - as_column(event_time)
    return classify(
        [
            ("unknown", delay.isNull()),
            ("early", delay < lit(timedelta(0))),
            ("on_time", delay <= lit(grace_period)),
            ("late", delay <= lit(late_limit)),
        ],
        default="very_late",
    )
