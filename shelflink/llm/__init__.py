"""Text corpus preparation for language model training: filtering, deduplication, scoring and formatting.

A document table has an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- it returns every input row once, with all input columns plus its output columns; an input column with the same name
  as an output column is overwritten, and no other column names are reserved;
- null text is treated as empty, and texts of any length are processed without truncation;
- empty input produces an empty result with the same schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its active tasks.
"""
