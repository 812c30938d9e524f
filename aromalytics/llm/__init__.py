"""Operators and jobs that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Workers get this code with each job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
