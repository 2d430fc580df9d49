"""Operators that prepare training data for language models.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` (an integer) and ``text``, and:

- treats null text as an empty string, and processes the full text without truncation;
- defines a *word* as a run of characters other than ASCII whitespace;
- returns identical results for duplicate rows, and an empty result for empty input;
- ignores other columns. If it passes them through, its output columns overwrite any with the same name.
"""

from closepass.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
