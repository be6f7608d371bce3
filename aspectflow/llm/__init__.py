"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. All operators share these conventions:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Rows with a null id are dropped. Rows are deduplicated by id, keeping the lexicographically greatest text.
* Other columns may have any name. Operators that return documents pass them through unchanged.
* An empty corpus returns an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its in-flight tasks.
"""
