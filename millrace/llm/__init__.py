"""Operators that turn crawled documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library depends
on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
