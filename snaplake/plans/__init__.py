"""Jobs: each reads a folder of tables, runs one report or load, returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with defaults,
pins the session to UTC, and leaves the physical plan to Catalyst.
"""
