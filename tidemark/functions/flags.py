"""Coverage flags: the tracked columns and their integer reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven coverage flags compared between releases, in table order.
TRACKED_FLAGS = ("gsm_out", "lte", "umts", "nr", "nr_dss", "nr_nsa_sa", "nr_sa")


def normalized_flag(name: str) -> Column:
    """A flag as an integer: rounded half to even, a missing value read as 0.

    So 0.9999999 gives 1 and 0.5 gives 0.
    """
    return F.coalesce(F.bround(F.col(name).cast("double"), 0).cast("int"), F.lit(0))


def normalized_flags(flags=TRACKED_FLAGS) -> list[Column]:
    """All tracked flags as normalised integer columns."""
    return [normalized_flag(c).alias(c) for c in flags]
