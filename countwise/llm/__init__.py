"""Preparation of language-model training data: one module per operation.

Every operator takes and returns DataFrames; :mod:`countwise.llm.queries`
applies them to a folder of tables.  Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this package's code with them, so it need
# not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
