"""Column expressions: AQI scoring, colour rules, display labels and time helpers."""
