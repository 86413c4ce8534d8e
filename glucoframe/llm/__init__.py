"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and, below it, the job that applies the operator
to a table of a tables folder. Tables are ``documents`` (doc_id, text, lang, source),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role, text). Operators
read the columns they name and ignore any others, whatever those are called.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
