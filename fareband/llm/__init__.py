"""Operators that turn a web crawl into training data for language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
