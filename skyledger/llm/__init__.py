"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents and works on whole texts; see
the module docstrings for what each one returns and for its treatment of null
and repeated rows.
"""
