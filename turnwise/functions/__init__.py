"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``expr``. All expressions run in the JVM and behave the same with ANSI mode on or off.
"""
