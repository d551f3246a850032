"""Preparing text corpora for training language models.

Each module holds one operator: ``url_filter``, ``packing``, ``quality``,
``embedding_dedup``, ``sharding``, ``exact_dedup``, ``toxicity``,
``lm_scoring``, ``mixing`` and ``jaccard_join``. ``queries`` applies them to a
folder of tables. Operators take and return DataFrames, keep every row and
accept nulls, empty texts and extra columns.
"""
