"""Preparing text for language-model training: what to keep, what to cut, how to mix.

Every module holds one operation on a table of documents (or pages, or vectors); ``jobs``
applies them to the tables of a data folder. The code that runs inside tasks travels with
them, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
