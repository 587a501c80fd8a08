"""Exact top-k search of a corpus by lexical, semantic and fused scores.

Every score is the dot product of a query vector and a document vector. Modules, from highest to lowest level:

=================  ==========================================================================================
``index``          Entry point. Fits scorers on a corpus and chooses between an in-memory and a sharded corpus.
``scorers``        TF-IDF, BM25 and embedding vectorizers; the first two use ``term_vectors``.
``rankers``        Spark plans that turn one or two scores into ranked lists.
``vectors``        Tables whose rows are vectorized inside a task.
``tiles``          Co-locates query blocks and document blocks in the same task.
``reducers``       Reduces the scores within each task, using the ``matrices`` and ``counting`` helpers.
=================  ==========================================================================================
"""
