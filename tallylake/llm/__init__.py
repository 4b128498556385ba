"""Text corpus preparation for language models: filtering, deduplication, tokenization and search.

Nothing else in the library imports this package. Its text operators take a DataFrame with
`doc_id` and `text` columns, and handle edge cases consistently:

- Null text is treated as empty, but stays null wherever the text is returned.
- Documents are ordered by `doc_id`, nulls last. Ties between rows with the same id but different
  text are broken by a hash of the text.
- Rows with the same id and text are treated as one document, and each gets that document's result.
- Other columns pass through, unless overwritten by an output column with the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize functions by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
