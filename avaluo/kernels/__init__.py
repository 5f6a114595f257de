"""Kernels that run inside executor tasks, on bounded batches partitioned by Spark.

They import nothing from the rest of this package and are pickled by value with the task, so the
package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
