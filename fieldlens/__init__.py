"""Governed, traceable Spark analytics over a field team's dirty tables and free-text notes."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run on executors by value, so executors need numpy,
# pandas and pyarrow but not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
