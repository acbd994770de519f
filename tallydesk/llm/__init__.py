"""Operators that turn raw pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
