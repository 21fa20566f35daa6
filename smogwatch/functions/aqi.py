"""Air-quality index scoring and the dashboard's colour rules, as Column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# PM2.5 breakpoints of the air-quality index, both ends inclusive:
# (PM2.5 low, PM2.5 high, AQI low, AQI high, category, health risk).
AQI_BANDS = (
    (0.0, 12.0, 0, 50, "GOOD", "LOW"),
    (12.1, 35.4, 51, 100, "MODERATE", "LOW"),
    (35.5, 55.4, 101, 150, "UNHEALTHY FOR SENSITIVE", "MEDIUM"),
    (55.5, 150.4, 151, 200, "UNHEALTHY", "HIGH"),
    (150.5, 250.4, 201, 300, "VERY UNHEALTHY", "HIGH"),
    (250.5, 500.4, 301, 500, "HAZARDOUS", "CRITICAL"),
)

# Health risks from least to most severe; a tie in frequency goes to the more
# severe one.  Any other text ranks below all of them.
RISK_SEVERITY = ("UNKNOWN", "LOW", "MEDIUM", "HIGH", "CRITICAL")

# Alert-feed colour of a health risk; anything else is red.
RISK_COLORS = (("LOW", "green"), ("MEDIUM", "yellow"), ("HIGH", "orange"))

# Map colour of an AQI value: the first upper bound it is below; else red.
AQI_COLOR_LIMITS = ((50.0, "green"), (100.0, "yellow"), (200.0, "orange"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_band(pm25: Column, low: float, high: float) -> Column:
    # NaN sorts above every number in Spark, so exclude it explicitly.
    return ~F.isnan(pm25) & (pm25 >= F.lit(low)) & (pm25 <= F.lit(high))


def round_half_even_2(x: Column) -> Column:
    """Round a double to 2 decimals, half-to-even on its exact binary value.

    ``format_number`` with a pattern rounds the exact binary value half-even,
    which matches Python's ``round(x, 2)``; Spark's ``round`` and ``bround``
    do not for values such as 0.125 or 0.0012 * 50 / 12.
    """
    return F.call_function("format_number", x, F.lit("0.00")).cast("double")


# Band index of a value outside every band (NULL, NaN, negative, in a gap, above 500.4).
OUTSIDE = len(AQI_BANDS)


def aqi_band(pm25: Column | str) -> Column:
    """0-based index of the AQI band holding a PM2.5 value; ``OUTSIDE`` when none does."""
    pm25 = _col(pm25)
    expr = None
    for index, (low, high, _, _, _, _) in enumerate(AQI_BANDS):
        cond = _in_band(pm25, low, high)
        expr = F.when(cond, F.lit(index)) if expr is None else expr.when(cond, F.lit(index))
    return expr.otherwise(F.lit(OUTSIDE))


def _band_constant(band: Column, values, outside, dtype: str) -> Column:
    """The band's entry of ``values``; ``outside`` for the ``OUTSIDE`` index."""
    items = [F.lit(v).cast(dtype) for v in values] + [F.lit(outside).cast(dtype)]
    return F.element_at(F.array(*items), band + 1)


def band_aqi_value(band: Column, pm25: Column | str) -> Column:
    """AQI inside a known band: slope * (pm25 - low) + AQI low, rounded to 2 places."""
    pm25 = _col(pm25)
    slopes = [(aqi_high - aqi_low) / (high - low) for low, high, aqi_low, aqi_high, _, _ in AQI_BANDS]
    lows = [low for low, _, _, _, _, _ in AQI_BANDS]
    aqi_lows = [float(aqi_low) for _, _, aqi_low, _, _, _ in AQI_BANDS]
    value = (_band_constant(band, slopes, None, "double") * (pm25 - _band_constant(band, lows, None, "double"))
             + _band_constant(band, aqi_lows, None, "double"))
    return round_half_even_2(value)


def band_category(band: Column) -> Column:
    """Category name of a band index."""
    return _band_constant(band, [category for *_, category, _ in AQI_BANDS], None, "string")


def band_health_risk(band: Column) -> Column:
    """Health risk of a band index; UNKNOWN outside every band."""
    return _band_constant(band, [risk for *_, risk in AQI_BANDS], "UNKNOWN", "string")


def aqi_value(pm25: Column | str) -> Column:
    """AQI of a PM2.5 concentration: linear within its band, rounded to 2 places.

    NULL, NaN, negative values, values above 500.4 and values in the gaps
    between bands (such as 12.05) get NULL; nothing is clamped.
    """
    return band_aqi_value(aqi_band(pm25), pm25)


def aqi_category(pm25: Column | str) -> Column:
    """Name of the AQI band of a PM2.5 concentration; NULL outside every band."""
    return band_category(aqi_band(pm25))


def health_risk(category: Column | str) -> Column:
    """Health risk of an AQI category; any other value, including NULL, is UNKNOWN."""
    category = _col(category)
    expr = None
    for _, _, _, _, name, risk in AQI_BANDS:
        cond = category == F.lit(name)
        expr = F.when(cond, F.lit(risk)) if expr is None else expr.when(cond, F.lit(risk))
    return expr.otherwise(F.lit("UNKNOWN"))


def pm25_health_risk(pm25: Column | str) -> Column:
    """Health risk straight from a PM2.5 concentration."""
    return band_health_risk(aqi_band(pm25))


def risk_severity(risk: Column | str) -> Column:
    """0 for UNKNOWN up to 4 for CRITICAL; -1 for any other text or NULL."""
    risk = _col(risk)
    expr = None
    for rank, name in enumerate(RISK_SEVERITY):
        cond = risk == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(-1))


def risk_color(risk: Column | str) -> Column:
    """Alert-feed colour: LOW green, MEDIUM yellow, HIGH orange, anything else red."""
    risk = _col(risk)
    expr = None
    for name, color in RISK_COLORS:
        cond = risk == F.lit(name)
        expr = F.when(cond, F.lit(color)) if expr is None else expr.when(cond, F.lit(color))
    return expr.otherwise(F.lit("red"))


def aqi_color(aqi: Column | str) -> Column:
    """Map colour of an AQI: below 50 green, 100 yellow, 200 orange, else red.

    NULL and NaN fall through to red, and the limits disagree with the bands
    on purpose: AQI 50 is GOOD but yellow, 100 MODERATE but orange, 200
    UNHEALTHY but red.
    """
    aqi = _col(aqi)
    expr = None
    for limit, color in AQI_COLOR_LIMITS:
        cond = ~F.isnan(aqi) & (aqi < F.lit(limit))
        expr = F.when(cond, F.lit(color)) if expr is None else expr.when(cond, F.lit(color))
    return expr.otherwise(F.lit("red"))
