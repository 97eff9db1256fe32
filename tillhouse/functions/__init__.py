"""Scalar and aggregate expressions implemented with Spark's built-in functions.

Each takes a column name and returns a ``Column``. None of them depends on the session's
time zone or ANSI mode, and none fails on invalid input.
"""
