"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text``; further
columns are ignored or passed through) and scales by Spark's partitioning.
"""
