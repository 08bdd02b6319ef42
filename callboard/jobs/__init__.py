"""Runnable jobs: each reads the tables under a location and returns its result.

Every job is a function ``job(spark, location, **parameters)``. ``location``
is a folder holding one ``{table}.parquet`` per source table. Jobs that keep
files (staging, snapshots, stream progress) put them under the session's
shared checkpoint folder, see :mod:`callboard.sources.workspace`.
"""
