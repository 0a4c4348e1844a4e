"""Nightly run parameters. Jobs never read the system clock, so a run can be rerun or backfilled later."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column

HOUR = 3600
DAY = 24 * HOUR

# The schedule, in seconds after midnight UTC: each night's window ends at 08:00 and is loaded at 08:10.
WINDOW_END_OF_DAY = 8 * HOUR
LOAD_TIME_OF_DAY = WINDOW_END_OF_DAY + 600
NIGHTLY_LOOKBACK_DAYS = 7


def parse_load_date(date_str: str) -> datetime:
    """Parse a yyyyMMdd load date into a naive datetime at midnight."""
    midnight = datetime.strptime(date_str, "%Y%m%d")
    if f"{midnight:%Y%m%d}" != date_str:
        raise ValueError(f"a load date reads yyyyMMdd, not {date_str!r}")
    return midnight


def load_dates(first_date: str, last_date: str) -> list[str]:
    """Return every load date from ``first_date`` to ``last_date``, inclusive."""
    start = parse_load_date(first_date)
    end = parse_load_date(last_date)
    if end < start:
        raise ValueError(
            f"the last date {last_date} is before the first date {first_date}"
        )
    return [
        f"{start + timedelta(days=offset):%Y%m%d}"
        for offset in range((end - start).days + 1)
    ]


@dataclass(frozen=True)
class Run:
    """Parameters of a single load run.

    Attributes:
        date: the load date as yyyyMMdd, which names the landing directory.
        time: the naive UTC timestamp written to ``added`` for new documents.
        window_end: the end of the extraction window, in epoch seconds.
        lookback_days: the length of the extraction window.
    """

    date: str
    time: datetime
    window_end: int
    lookback_days: int = 1

    def __post_init__(self) -> None:
        parse_load_date(self.date)
        if self.time.tzinfo is not None:
            raise ValueError("give the run time as a UTC wall clock without a zone")
        if self.lookback_days < 1:
            raise ValueError("the look-back is at least one day")

    @classmethod
    def on(
        cls,
        date: str,
        *,
        time: datetime | None = None,
        window_end: int | None = None,
        lookback_days: int = 1,
    ) -> "Run":
        """Create the run for ``date``. ``time`` and ``window_end`` default to the nightly schedule."""
        midnight = parse_load_date(date)
        if window_end is None:
            window_end = (
                int(midnight.replace(tzinfo=UTC).timestamp()) + WINDOW_END_OF_DAY
            )
        return cls(
            date,
            time or midnight + timedelta(seconds=LOAD_TIME_OF_DAY),
            window_end,
            lookback_days,
        )

    @property
    def window_start(self) -> int:
        return self.window_end - self.lookback_days * DAY

    @property
    def label(self) -> str:
        """An identifier that is unique to this run and stable across restarts."""
        return f"{self.date}-{self.time:%Y%m%dT%H%M%S%f}-{self.window_end}-{self.lookback_days}d"

    def covers(self, epoch: Column) -> Column:
        """Check whether ``epoch`` is within the extraction window. Both bounds are exclusive."""
        return (epoch > self.window_start) & (epoch < self.window_end)


# Runs used by the named queries: the last run that merged its users, the last run that landed its files,
# the following day's catch-up run, and the run that is due.
LAST_MERGED_RUN = Run.on("20240924", lookback_days=NIGHTLY_LOOKBACK_DAYS)
LAST_LANDED_RUN = Run.on("20240930", lookback_days=NIGHTLY_LOOKBACK_DAYS)
CATCH_UP_RUN = Run.on("20241001", lookback_days=NIGHTLY_LOOKBACK_DAYS)
DUE_RUN = Run.on(
    "20241108", time=datetime(2024, 11, 8, 16), lookback_days=NIGHTLY_LOOKBACK_DAYS
)
