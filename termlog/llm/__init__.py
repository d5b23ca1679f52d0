"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; `queries` applies them to whole
tables. Operators read only the columns they are told to, so further columns of
any name do no harm. Tasks import this package, so it must be installed on the
executors or shipped with `--py-files`.
"""
