"""The trip fingerprint id: an MD5 over the trip's identifying values as text.

The id is not unique (location pairs such as 1, 23 and 12, 3 print alike and
repeated rows repeat it), so it is never used as a key.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of a wall-clock time.

    The ``timestamp_ntz`` text form never passes through the session time
    zone (formatting would, and would shift times inside a daylight-saving
    gap); sub-second digits are cut.
    """
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def _expand_scientific(text: Column) -> Column:
    """Plain decimal form of Spark's scientific double text, e.g. '1.25E-5'."""
    sign = F.regexp_extract(text, r"^(-?)", 1)
    lead = F.regexp_extract(text, r"^-?(\d)\.", 1)
    frac = F.regexp_replace(F.regexp_extract(text, r"\.(\d+)E", 1), r"0+$", "")
    exp = F.regexp_extract(text, r"E(-?\d+)$", 1).cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    whole = F.concat(sign, lead, frac, F.repeat(F.lit("0"), exp - F.length(frac)))
    mixed = F.concat(sign, lead, F.substring(frac, F.lit(1), exp), F.lit("."),
                     F.substring(frac, exp + 1, F.length(frac)))
    return F.when(exp < 0, small).when(F.length(frac) <= exp, whole).otherwise(mixed)


def double_text(x: Column) -> Column:
    """The shortest decimal text of a double, without a trailing '.0'.

    Whole values print as integers; other values use Spark's shortest
    round-trip text, which is plain decimal for magnitudes in [1e-3, 1e7).
    Outside that range Spark prints scientific notation, which is expanded
    to plain digits. Only cheap numeric checks run per row; the regular
    expressions touch the rare values outside the range.
    """
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    plain_range = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7))
    text = x.cast("string")
    return (F.when(x.isNull(), F.lit(None).cast("string"))
             .when(whole & (x == 0) & (text == F.lit("-0.0")), F.lit("-0"))
             .when(whole, x.cast("long").cast("string"))
             .when(plain_range | F.isnan(x) | ~text.contains("E"), F.regexp_replace(text, r"\.0$", ""))
             .otherwise(_expand_scientific(text)))


def trip_id(service: Column, pickup: Column, dropoff: Column, pu: Column, do: Column,
            fare: Column) -> Column:
    """Lower-case hex MD5 of the six values concatenated, NULL printed as ''."""
    parts = [service, timestamp_text(pickup), timestamp_text(dropoff),
             pu.cast("string"), do.cast("string"), double_text(fare)]
    return F.md5(F.concat_ws("", *[F.coalesce(p, F.lit("")) for p in parts]))
