"""Prepare a text corpus for language model training: extract, filter, deduplicate and tokenize.

Every operator takes a DataFrame of documents (an integer ``doc_id`` and ``text``) or pages
(``url`` and ``html``) and follows these conventions unless its docstring says otherwise:

- It returns one row per input row, so duplicates are preserved and empty input gives empty output.
- Extra columns pass through, unless overwritten by an output column of the same name (ignoring case).
- Null text is treated as empty. Each text is read in full and must fit in a task's memory.
- A null ``doc_id`` sorts last. Rows with the same id are tied, so neither precedes the other.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
