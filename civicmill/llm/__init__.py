"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions:

- Null text is treated as an empty string.
- Each text is processed in full, regardless of length. Worker memory must be many times the size of the text.
- Empty input produces an empty result with the usual schema.
- Every row is a document, including duplicate rows and rows with a null ID.
- Output columns overwrite input columns of the same name. Unrelated input columns do not affect the result.
- Intermediate results are stored under ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.

``jobs`` applies each operator to the standard tables.
"""
