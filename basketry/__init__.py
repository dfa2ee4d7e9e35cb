"""Price indices for many baskets at once, built on Apache Spark.

``plans`` contains the jobs, each of which runs on a directory of tables. Jobs are composed from
``sources`` (readers and writers), ``operators`` and ``models`` (DataFrame transformations), and
``incremental`` and ``streaming`` (incrementally updated tables). ``functions`` provides the
underlying column expressions, and ``scale`` provides skew-resistant joins and windows.
"""

__version__ = "0.1.0"
