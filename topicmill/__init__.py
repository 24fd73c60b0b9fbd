"""Topic models and text statistics for wiki dumps, on Spark.

``functions`` provides column expressions and ``operators`` provides DataFrame transformations.
``topics`` fits and applies models, and ``sources`` reads and writes data. ``plans`` and ``streaming``
compose these into batch and streaming jobs, and ``queries`` builds reports over a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few Python worker helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
