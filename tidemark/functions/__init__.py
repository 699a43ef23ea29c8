"""Column expressions shared by the operators and jobs."""

from tidemark.functions.flags import TRACKED_FLAGS, normalized_flag, normalized_flags
from tidemark.functions.links import dataset_name, file_name, release_label
from tidemark.functions.releases import day_before, first_day, open_end_date
from tidemark.functions.uploads import (
    fill_default_call,
    fill_default_lyrcount,
    fill_default_uploaded,
    format_upload_time,
    parse_int_key,
    technology_marker_columns,
    version_phase,
)

__all__ = [
    "TRACKED_FLAGS",
    "normalized_flag",
    "normalized_flags",
    "dataset_name",
    "file_name",
    "release_label",
    "day_before",
    "first_day",
    "open_end_date",
    "fill_default_call",
    "fill_default_lyrcount",
    "fill_default_uploaded",
    "format_upload_time",
    "parse_int_key",
    "technology_marker_columns",
    "version_phase",
]
