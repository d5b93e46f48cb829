"""Operators that turn a raw text corpus into training data for language models.

Inputs are document DataFrames with an integer ``doc_id``, a ``text`` and, where relevant, a
``source`` column. Unless an operator documents otherwise:

* null text is treated as an empty string, and a null id or source as a regular value;
* texts are processed in full, without truncation;
* each input row, including duplicates, produces one output row, and empty input gives empty output;
* extra columns pass through, but are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
