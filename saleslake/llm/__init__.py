"""Operations for preparing training corpora: near-duplicate removal, tokenisation, packing, filters.

Every module holds one operation on a table of documents (or vectors) and can be used alone;
``queries`` applies each of them to a folder of tables. Functions of this package that run on
executors are sent there whole, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
