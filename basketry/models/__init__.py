"""Statistical models: multilateral and regression indices, calibration and prediction."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
