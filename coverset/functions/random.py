"""Keyed uniform draws.

Every random choice in the library is a pure function of a text key such as
``'cal:<seed>:<row_id>'``: the first 13 hex digits of its MD5 digest read as an integer and
divided by 2**52.  Draws therefore do not depend on partitioning, task retries or arrival
order, and a SQL engine with ``md5`` reproduces them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def uniform_of(key: Column) -> Column:
    """U(key) in [0, 1) for a string column ``key``."""
    return F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def keyed_uniform(purpose: str, *parts) -> Column:
    """U('purpose:part1:part2...'); parts are columns or plain values joined with ':'."""
    pieces = [F.lit(purpose)]
    for part in parts:
        pieces.append(F.lit(":"))
        pieces.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
    return uniform_of(F.concat(*pieces))
