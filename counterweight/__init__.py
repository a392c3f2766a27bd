"""Counterparty credit exposure on Spark: compute exposure cubes and reports from trade files."""

import sys

from pyspark import cloudpickle

from counterweight.model import Model

__all__ = ["Model"]
__version__ = "0.1.0"

# Pickle the few functions that run inside tasks by value, so this package does not have to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
