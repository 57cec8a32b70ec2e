"""Test suite for tickerloom."""

import sys

from pyspark import cloudpickle

# Pickle by value: the fake clients run on executors, where the tests package may not be importable.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
