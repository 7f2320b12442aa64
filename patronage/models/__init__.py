"""Machine learning models. Fitting runs Spark jobs and collects only bounded-size parameters to the driver.

Matrix arithmetic runs in NumPy on Arrow batches. The equivalent column expressions generate methods
too large for the JVM to compile, and run several times slower.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
