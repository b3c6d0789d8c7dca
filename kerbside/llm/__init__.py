"""Text corpus preparation for language model training.

The operators extract, classify, deduplicate, mix, tokenize and search documents. They share these conventions:

- An operator reads only the columns listed in its docstring. Other columns, regardless of name,
  are ignored or passed through; an output column overwrites an input column with the same name.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are never truncated, regardless of length.
- Intermediate tables are staged in the session's shared directory, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
