"""Preparation of text corpora for language-model training.

Each module holds one operator on Spark DataFrames; :mod:`boxroll.llm.queries`
applies them to the tables of a data folder. Operators that run Python on the
executors need this package on the executors' path (installed, or ``--py-files``).
"""
