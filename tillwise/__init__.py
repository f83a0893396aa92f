"""Customer segmentation on Apache Spark: from raw till exports to named, scored segments."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run inside tasks are pickled by value, so executors need numpy and
# pyarrow but no installed copy of this package. Such functions import their helpers by name,
# because referencing a module would serialize the entire module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
