"""Match, merge and analyse place datasets with Apache Spark.

Two sources describe the same places without a shared id: a commercial feed ("fsq") and a
community map ("osm"). ``placematch.plans`` and ``placematch.streaming`` contain the jobs; the other
packages contain the DataFrame transformations that the jobs are built from.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with their
# task, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
