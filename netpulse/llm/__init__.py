"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface (column names and
parameters are arguments) and, at its end, the job that applies it to a folder
of tables.  Task functions run from this package, so it must be importable on
the executors (``--py-files`` or an installed wheel).
"""
