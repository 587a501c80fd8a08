"""Operators that prepare a text corpus for language model training.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They read no other columns, so
extra columns may have any name. Rows with the same ``doc_id`` and ``text`` are duplicates of one document. See
:mod:`tariffmatch.llm.jobs` for prebuilt jobs. Nothing else in the library depends on this package.
"""
