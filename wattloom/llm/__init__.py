"""Operators that prepare text corpora for training language models.

Operators take and return DataFrames. A document table has ``doc_id`` and ``text`` columns. Unless stated otherwise:

- Null text is treated as empty, and text is never truncated.
- ``doc_id`` is a pass-through column. It may be null or duplicated, and each row is evaluated on its own text.
- Reports have a fixed schema and ignore extra input columns. Filters preserve all input columns, regardless of name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss. They are deleted when
the application ends, or on exiting a ``wattloom.sources.files.scratch_scope`` that wraps the operator; write the
result out before then.
"""
