"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator returns every input row, including duplicates, and appends
its results as new columns. An output column overwrites an input column of the same name; unrelated
columns are never read or modified, regardless of their names. Null text is treated as empty,
invalid UTF-8 bytes are treated as U+FFFD, and empty input produces empty output. Texts are loaded
in full; a task needs memory for a few megabytes of text, or for the longest text if that is larger.

Executor-side code is pickled by value, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
