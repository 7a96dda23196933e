"""Configuration for the standard reports."""

from dataclasses import dataclass

# Default series, quarter, area and year range for the reports.
HEADLINE_SERIES = "PRS30006032"
HEADLINE_PERIOD = "Q01"
NATION = "nation"
POPULATION_YEARS = (2013, 2018)

YearRange = tuple[int, int]


@dataclass(frozen=True)
class ReportSettings:
    """Report filters. `years` is an inclusive range, or None for all years."""

    series_id: str = HEADLINE_SERIES
    period: str = HEADLINE_PERIOD
    area: str = NATION
    years: YearRange | None = POPULATION_YEARS


DEFAULT_SETTINGS = ReportSettings()
