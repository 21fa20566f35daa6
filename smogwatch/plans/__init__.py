"""Queries over a folder of tables, each as (spark, tables_dir) -> DataFrame, with reference SQL."""
