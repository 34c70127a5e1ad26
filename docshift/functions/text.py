"""Text and timestamp normalisation, as ``Column -> Column`` expressions.

All of these are built-in Spark functions, so they run inside whole-stage
code generation.  Spark's ``trim`` removes only U+0020 spaces, which is the
intended behaviour: no-break spaces and other characters are kept as typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, case: str | None = None) -> Column:
    """Trim U+0020 spaces, then lower-case (``"lower"``), upper-case (``"upper"``) or keep case."""
    trimmed = F.trim(_col(c))
    if case == "lower":
        return F.lower(trimmed)
    if case == "upper":
        return F.upper(trimmed)
    if case is None:
        return trimmed
    raise ValueError(f"unknown case mode: {case!r}")


def compose_name(*parts: Column | str) -> Column:
    """Trim each part and join the parts with one space; a null part is skipped."""
    return F.concat_ws(" ", *[F.trim(_col(p)) for p in parts])


def utc_text(c: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, dropping fractions of a second.

    The result does not depend on the session time zone: the instant is turned
    into whole epoch seconds, added to a zone-less epoch, and the zone-less value
    is printed.  Fractions are truncated, never rounded.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(_col(c)), epoch)
    text = wall_clock.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))
