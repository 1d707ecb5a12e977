"""Predefined pipelines over a dataset folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Plans only wire tables to operators and jobs. Any data they persist goes to a new location in the
session's shared checkpoint directory, so the dataset itself is never modified.
"""
