"""Corpus preparation for language-model training: filtering, deduplication, scanning, search and output.

Operators take documents with an integer `doc_id` and a `text` column. They read only the columns they specify, so
other columns may have any name, and they never truncate a text.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
