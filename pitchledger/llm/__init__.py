"""Operators that prepare text corpora for language-model training. Nothing else in the library imports them.

Document operators read ``doc_id`` and ``text`` and follow these conventions, plus any in their own docstrings:

- The output has one row per input row, with the input columns followed by the operator's output columns. An input
  column with the same name as an output column is overwritten; all other columns pass through unchanged.
- A null ``text`` is treated as empty. Rows with a null ``doc_id`` are kept and sort last.
- Duplicate rows are allowed and produce identical results. Empty input produces empty output.

``plans`` provides prebuilt pipelines that run on a dataset folder.
"""
