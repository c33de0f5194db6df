"""shoplens: Spark jobs over an online shop's tables and API request log.

The package turns the shop's catalogue, basket, order, payment and account data
into DataFrame operators that run over whole tables:

* ``sources``   typed table reads, request-log parsing, snapshot and JSON writers
* ``functions`` column expressions shared by the operators (money, text, JSON, HMAC, paging, ids)
* ``operators`` DataFrame -> DataFrame operators grouped by domain
* ``plans``     one job per published query: read the tables, run the operators
* ``streaming`` Structured Streaming jobs over the request log
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Python workers (the per-key folds) are shipped with the task by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
