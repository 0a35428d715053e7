"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Spark's Python workers get this package's code with each job and need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
