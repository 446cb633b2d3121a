"""Load, reconcile and analyse first-name birth counts on Spark."""

import sys

from pyspark import cloudpickle

# Serialize this package's UDFs by value so that it does not have to be installed on the
# executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
