"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators read only the specified columns,
so additional columns never affect them, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
