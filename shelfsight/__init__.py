"""Book-market analytics and library acquisition planning on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
