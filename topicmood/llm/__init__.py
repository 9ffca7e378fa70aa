"""Text corpus preparation for language model training: scoring, deduplication, mixing, encoding.

Every operator takes and returns DataFrames. `queries` applies them to a directory of tables.
"""

from pyspark import cloudpickle

import topicmood

# Serialize this package by value with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(topicmood)
