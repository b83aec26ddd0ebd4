"""Operators that prepare a text corpus for language-model training.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as empty, and empty input produces an empty result;
* documents are ordered by ``doc_id`` ascending, with nulls last;
* rows with the same ID and text count as one document and each receives the same result;
* other columns pass through, unless overwritten by an output column of the same name.

Several operators scan their input more than once, so it should be materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
