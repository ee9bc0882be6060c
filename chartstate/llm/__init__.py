"""Corpus preprocessing for language model training: scoring, cleaning, encoding and sharding.

Operators read only their documented input columns and use internal names for intermediate ones, so
extra columns never cause conflicts. Operators that pass input columns through overwrite any that
share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
