"""Text renderings: plain decimal numbers and well-known-text points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(c: Column | str) -> Column:
    """A double as the shortest decimal that reads back the same, never with an exponent.

    Spark renders doubles with the shortest round-trip digits but switches to
    ``d.dddE-n`` below 1e-3 and at 1e7 and above; the exponent form is moved
    into the digits here, then trailing zeros and a trailing point are removed.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 1)
    ip = F.regexp_extract(s, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 2)
    fp = F.regexp_extract(s, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 3)
    ex = F.regexp_extract(s, r"^(-?)([0-9]+)\.?([0-9]*)E(-?[0-9]+)$", 4).cast("int")
    digits = F.concat(ip, fp)
    pos = F.length(ip) + ex
    expanded = (F.when(pos <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -pos), digits))
                .when(pos >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), pos - F.length(digits))))
                .otherwise(F.concat(F.substring(digits, 1, pos), F.lit("."),
                                    F.substring(digits, pos + 1, 400))))
    plain = F.when(F.length(mant) > 0, F.concat(sign, expanded)).otherwise(s)
    no_zeros = F.when(plain.contains("."), F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")) \
        .otherwise(plain)
    return F.when(c.isNotNull(), no_zeros)


def point_wkt(lon: Column | str, lat: Column | str) -> Column:
    """``POINT(lon lat)`` with both numbers in plain shortest decimal."""
    return F.concat(F.lit("POINT("), plain_decimal(lon), F.lit(" "), plain_decimal(lat), F.lit(")"))
