"""Operations for preparing language-model training data.

The functions here take and return DataFrames of documents, conversations or vectors. ``queries`` in each
module apply them to a folder of tables.
"""

from pyspark import cloudpickle

import boxoffice

# Ship this package's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(boxoffice)
