"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise,
it handles edge cases as follows:

* Null text is treated as an empty string, and long text is not truncated.
* Null and duplicate ids are allowed. Every input row produces an output row.
* Empty input produces an empty result with the usual schema.
* Extra columns pass through, but are overwritten by output columns of the same name.
"""
