"""Release labels (``yyyyMM``) and the dates derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year of the open end date given to each state's latest release.
OPEN_END_YEAR = 9999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_day(release) -> Column:
    """Day 1 of the release month: ``202401`` gives 2024-01-01."""
    return F.to_date(_col(release), "yyyyMM")


def day_before(release) -> Column:
    """The day before the release begins: ``202401`` gives 2023-12-31."""
    return F.date_sub(first_day(release), 1)


def open_end_date(release) -> Column:
    """Last day of the release's month in year 9999: ``202402`` gives 9999-02-28."""
    month = F.month(first_day(release))
    return F.last_day(F.make_date(F.lit(OPEN_END_YEAR), month, F.lit(1)))
