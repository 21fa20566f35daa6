"""Display labels, formatted the way Python's format specifications print them.

``format_number`` with a pattern rounds the exact binary value half-to-even,
the same as Python's ``f"{x:.1f}"``; ``format_string``/``printf`` do not
(100.5 prints as 101 there, as 100 in Python).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` with ``decimals`` decimals and no grouping; NULL stays NULL."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", x, F.lit(pattern))


def python_fixed(x: Column, decimals: int) -> Column:
    """As ``fixed`` but NULL and NaN print as Python prints a float NaN: 'nan'."""
    return F.when(x.isNull() | F.isnan(x), F.lit("nan")).otherwise(fixed(x, decimals))


def thousands(n: Column) -> Column:
    """An integer with comma thousands separators ('1,234')."""
    return F.format_number(n.cast("long"), 0)


def python_str(text: Column) -> Column:
    """Text as Python's ``str`` prints it: NULL becomes 'None'."""
    return F.coalesce(text, F.lit("None"))
