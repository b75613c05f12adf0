"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
