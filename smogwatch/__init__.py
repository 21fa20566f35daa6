"""smogwatch: Spark-native analytics for air-quality monitoring data.

The package turns landed monitoring-API responses into a raw readings table,
scores PM2.5 readings as an air-quality index, rolls them up per city and day,
and serves the dashboard views (headline figures, trends, alert feed, map,
forecasts) as DataFrames, in batch and as Structured Streaming jobs.

Layout:
    functions/  Column -> Column expressions (AQI scoring, colours, labels, time).
    sources/    Declared schemas, table readers and writers, payload parsing.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      Whole queries over a folder of tables: (spark, tables_dir) -> DataFrame.
    streaming/  Structured Streaming jobs with checkpointed, restartable sinks.
"""

__version__ = "0.1.0"
