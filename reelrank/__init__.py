"""A hybrid movie recommender on Spark that turns raw ratings into evaluated recommendations with explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with the tasks that call them, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
