"""Operators that turn a web crawl into a training corpus for language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, extra columns pass through, added columns overwrite existing ones of the same name,
and empty input produces empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
