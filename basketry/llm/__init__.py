"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Each operator is a module of DataFrame transformations, and ``jobs`` applies them to a directory of
tables. ``texts`` and ``chains`` contain the shared NumPy kernels; ``frames`` and ``components``
contain the shared Spark helpers. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
