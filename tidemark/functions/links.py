"""Download links: file name, release label and per-state dataset name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the per-state dataset names derived from archive links.
DATASET_PREFIX = "cov_"
ARCHIVE_SUFFIX = ".zip"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(href) -> Column:
    """The text after the last ``/`` of a link."""
    return F.substring_index(_col(href), "/", -1)


def release_label(href) -> Column:
    """The file name's text before its first ``_`` (all of it without one)."""
    return F.substring_index(file_name(href), "_", 1)


def dataset_name(href) -> Column:
    """``.../202404_Versorgung_Nordmark-Ost.zip`` gives ``cov_nordmark_ost_202404``.

    The file name is cut before ``.zip`` and split on ``_``; fewer than three
    tokens give NULL.
    """
    stem = F.substring_index(file_name(href), ARCHIVE_SUFFIX, 1)
    tokens = F.split(stem, "_")
    third = F.get(tokens, 2)
    return F.when(
        F.size(tokens) >= 3,
        F.concat(F.lit(DATASET_PREFIX), F.lower(F.translate(third, "-", "_")), F.lit("_"), F.get(tokens, 0)),
    )
