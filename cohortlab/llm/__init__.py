"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface on DataFrames and, below it, the query
that applies it to a folder of tables. Shared helpers: :mod:`words` (word and shingle kernels),
:mod:`spans` (pattern matches as column expressions), :mod:`components` (connected components)
and :mod:`tasks` (running kernels on executors).
"""
