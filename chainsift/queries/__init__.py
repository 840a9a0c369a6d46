"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` contains ``<table>.parquet`` for each input
table, and returns a DataFrame. Queries that wrap a job write its output to a new scratch directory;
call the job directly to keep the output files.
"""
