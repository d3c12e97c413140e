"""Operators that turn a web-scale corpus into training data for language models.

Each operator is a DataFrame transformation in its own module, and ``queries`` applies them to the
tables in a data directory. They share these conventions:

* Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is
  never truncated.
* Other columns pass through. An input column with the same name as an output column is replaced.
* Duplicate rows are preserved, unless the operator's purpose is deduplication.
* Empty input produces an empty result with the usual schema.
* Intermediate results are checkpointed under ``spark.checkpoint.dir`` to survive executor loss.
"""
