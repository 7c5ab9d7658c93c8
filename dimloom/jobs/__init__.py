"""Runnable jobs: each takes a session and the folder holding the raw sources.

A job reads the sources it needs from ``<source_dir>/<name>.parquet``,
composes the library's builders and operators, and returns a DataFrame.
Jobs that store tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what was stored.

Modules by area: ``warehouse`` (dimensions and facts), ``loads`` (stored
targets and whole refreshes), ``sources`` (increments and checks),
``cleansing``, ``joins``, ``reports``, ``quality``, ``working_time`` (rest,
presence, pay against work) and ``upkeep`` (a stored warehouse over months). Each has an
``*_sql`` sibling that states the jobs' results as DuckDB SQL over the same
Parquet files, which the tests compare with the Spark results;
``sql_fragments`` holds the column rules in SQL form.
"""
