"""Card-payment analytics on PySpark: fraud, forecasting, segmentation, routing and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
