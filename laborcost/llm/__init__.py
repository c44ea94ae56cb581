"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or pages); ``queries``
applies them to the tables of an input folder. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# The operators run Python in Spark tasks; shipping their code by value spares
# the executors from having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
