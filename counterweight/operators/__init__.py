"""DataFrame-to-DataFrame operators.

Operators are independent of input and output storage. Some materialize an intermediate table in scratch
storage, to collect metrics or to reuse it, and therefore trigger Spark jobs when called.
"""
