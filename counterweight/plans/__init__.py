"""Queries that connect operators to input tables and output directories.

Every query is a function of ``(spark, data)``, where ``data`` is the input table directory or
an ``Inputs`` object. Queries that write tables also take an ``output`` directory, and those that
depend on the market model take ``settings``.
"""
