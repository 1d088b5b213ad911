"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, operators handle edge cases as follows:

- Only the documented input columns are read, so other columns cannot collide with internal ones.
- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are processed in full.
- Every input row produces one result, including duplicate rows and rows with null or duplicate IDs.
- Empty input produces an empty result with the usual schema.
- The ``drop_...`` functions return the retained rows with all columns unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
