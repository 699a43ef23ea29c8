"""Upload-side scalar rules: phase labels, technology markers, defaults, formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funding phase by the second character of a plan version code.
PHASE_BY_SECOND_CHAR = {
    "0": "1 Antragstellung",
    "1": "2 Planung",
    "2": "3 Zwischennachweis",
    "3": "4 Verwendungsnachweis",
}
# Phase of a one-character version code.
SINGLE_CHAR_PHASE = "1 Antragstellung"

# Technology markers: label and the lower-case substrings that set it.
VDSL_MARKERS = ("vdsl", "vectoring")
FTTC_MARKER = "fttc"
FTTH_MARKER = "ftth"
FTTB_MARKER = "fttb"
# Project ids from this value on are fibre-to-the-home projects when their
# technology is unknown; smaller ids are FTTH/B.
FTTH_ID_THRESHOLD = 1_000_000

# Queue defaults for unknown values.
UNKNOWN_CALL = "0.unbekannt"
NULL_CALL_TEXT = "NULL"
UNKNOWN_UPLOADED = "unbekannt"
DEFAULT_LYRCOUNT = 1


# An optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_phase(version) -> Column:
    """Funding phase label of a plan version code, NULL when none applies."""
    v = _col(version)
    second = F.substring(v, 2, 1)
    expr = None
    for char, label in PHASE_BY_SECOND_CHAR.items():
        expr = F.when(second == char, label) if expr is None else expr.when(second == char, label)
    return expr.when(F.length(v) == 1, SINGLE_CHAR_PHASE)


def technology_marker_columns(vdsl, fttc, ftth, fttb, fod_id) -> dict[str, Column]:
    """The four technology markers from free text, tested case-insensitively.

    Each marker reads its own input column, so the same rule serves a single
    free-text technology (pass it four times) and a stored queue row. A NULL
    FTTH input falls back to the project id.
    """
    vd, tc, th, tb = (F.lower(_col(c)) for c in (vdsl, fttc, ftth, fttb))
    pid = _col(fod_id)
    vdsl_hit = None
    for marker in VDSL_MARKERS:
        hit = vd.contains(marker)
        vdsl_hit = hit if vdsl_hit is None else (vdsl_hit | hit)
    return {
        "vdsl": F.when(vdsl_hit, "VDSL"),
        "fttc": F.when(tc.contains(FTTC_MARKER), "FTTC"),
        "ftth": (
            F.when(_col(ftth).isNull() & (pid >= FTTH_ID_THRESHOLD), "FTTH")
            .when(_col(ftth).isNull() & (pid < FTTH_ID_THRESHOLD), "FTTH/B")
            .when(th.contains(FTTH_MARKER), "FTTH")
        ),
        "fttb": F.when(tb.contains(FTTB_MARKER), "FTTB"),
    }


def fill_default_call(call) -> Column:
    """``0.unbekannt`` for a missing call or the text ``NULL``."""
    c = _col(call)
    return F.when(c.isNull() | (c == NULL_CALL_TEXT), UNKNOWN_CALL).otherwise(c)


def fill_default_lyrcount(lyrcount) -> Column:
    """One layer when the count is missing."""
    return F.coalesce(_col(lyrcount), F.lit(DEFAULT_LYRCOUNT))


def fill_default_uploaded(uploaded) -> Column:
    """``unbekannt`` for a missing upload time."""
    return F.coalesce(_col(uploaded), F.lit(UNKNOWN_UPLOADED))


def format_upload_time(ts) -> Column:
    """``2024-03-05 07:08:09.9`` gives ``05.03.2024, 07:08:09``: fractions cut off.

    Built from the timestamp's own fields, so a timestamp without time zone
    reads the same in any session time zone (also inside a daylight-saving
    gap, where a zone-based format would shift it).
    """
    t = _col(ts)
    return F.format_string("%02d.%02d.%04d, %02d:%02d:%02d", F.dayofmonth(t), F.month(t), F.year(t),
                           F.hour(t), F.minute(t), F.second(t))


def parse_int_key(text) -> Column:
    """Integer value of an id text, NULL when malformed.

    Surrounding spaces are allowed and leading zeros too; the text must be an
    optional sign and decimal digits that fit a 32-bit integer.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int"))
