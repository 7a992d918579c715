"""Operators that prepare a corpus for training language models.

They work on *documents*: rows with an integer ``doc_id`` and a ``text``. Unless documented
otherwise:

* null text is treated as an empty string, and text is never truncated;
* an empty input produces an empty result;
* an output column overwrites an input column of the same name, and extra input columns do not
  affect the operator.

Nothing else in ranktide imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need ranktide installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
