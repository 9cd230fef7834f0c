"""Card-fraud analytics on Spark: features, models, thresholds, monitoring and scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers with the tasks that use them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
