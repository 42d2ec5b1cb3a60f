"""Operators that prepare a text corpus for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text``; web pages are rows with an integer
``page_id``, a ``url`` and its ``html``. There are two kinds of operators:

* a report returns one row per input row, with the id and its own result columns. It ignores all
  other input columns, regardless of their names;
* a filter or rewrite returns exactly the input columns.

Input columns therefore never collide with result columns. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
