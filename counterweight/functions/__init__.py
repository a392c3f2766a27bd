"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where`` or
``expr``. The expressions use only built-in functions and run in the JVM.
"""
