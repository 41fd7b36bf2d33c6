"""Column functions for station coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.schema import EARTH_RADIUS_KM

# Optional direction, then degrees:minutes:seconds, each an unsigned decimal number.
DMS_PATTERN = r"^([+NE\-SW]?)([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$"


def strip_space(text: Column) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# Degrees:minutes:seconds alone, each an unsigned decimal number.
DMS_BODY = r"^([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?):([0-9]+(?:\.[0-9]+)?)$"


def dms_to_degrees(text: Column | str, signed: bool = True) -> Column:
    """A degree:minute:second coordinate as signed decimal degrees.

    The text is trimmed; an optional first character ``+``, ``N`` or ``E`` means
    positive, ``-``, ``S`` or ``W`` negative, none positive. Anything that is not
    exactly three unsigned numbers separated by colons gives NULL.

    With ``signed=False`` the coordinate is read as older chart scripts read it:
    the first character is always taken as the direction and dropped, and only
    ``S`` or ``W`` negate, so ``-009:07:30`` reads as 9.125 and an unsigned
    ``52:30:00`` as 2.5.
    """
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    if signed:
        pattern, body_group, sign_char = DMS_PATTERN, 2, F.regexp_extract(t, DMS_PATTERN, 1)
        negatives = ["-", "S", "W"]
        body = t
    else:
        pattern, body_group, sign_char = DMS_BODY, 1, F.substring(t, 1, 1)
        negatives = ["S", "W"]
        body = F.substring(t, 2, 1 << 30)

    def part(i: int) -> Column:
        return F.regexp_extract(body, pattern, body_group + i).cast("double")

    magnitude = part(0) + part(1) / 60.0 + part(2) / 3600.0
    return F.when(body.rlike(pattern), F.when(sign_char.isin(*negatives), -magnitude).otherwise(magnitude))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
