"""Clean, link and publish library catalogs with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
