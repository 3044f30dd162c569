"""The range of completed weeks that a report covers."""

from dataclasses import dataclass, field
from datetime import date, timedelta

DEFAULT_FIRST_WEEK_ID = 202401


def week_start_of(day: date) -> date:
    """Return the Sunday on or before `day`."""
    return day - timedelta(days=day.isoweekday() % 7)


def _first_sunday(year: int) -> date:
    return week_start_of(date(year, 1, 7))


@dataclass(frozen=True)
class ReportPeriod:
    """The Sunday-to-Saturday weeks from `first_week_id` (YYYYWW) that end before `as_of`."""

    as_of: date = field(default_factory=date.today)
    first_week_id: int = DEFAULT_FIRST_WEEK_ID

    @property
    def first_day(self) -> date:
        """The Sunday of the first week whose id is at least `first_week_id`."""
        year, week_number = divmod(self.first_week_id, 100)
        sunday = _first_sunday(year) + timedelta(weeks=max(week_number - 1, 0))
        return min(sunday, _first_sunday(year + 1))

    @property
    def last_day(self) -> date:
        """The last Saturday strictly before `as_of`."""
        return week_start_of(self.as_of) - timedelta(days=1)

    @property
    def last_week_start(self) -> date:
        """The Sunday of the last completed week."""
        return week_start_of(self.last_day)

    def weeks_before(self, weeks: int) -> date:
        """Return the Sunday `weeks` weeks before the first week, for lookback comparisons."""
        return self.first_day - timedelta(weeks=weeks)
