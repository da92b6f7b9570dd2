"""Corpus preparation for language-model training, as Spark jobs.

One module per operator. Each has functions that take and return DataFrames,
and a job taking ``(spark, tables)`` that applies them to a folder of tables.
Documents have the columns ``doc_id, text, lang, source, n_chars``; other
columns are carried along by every function that returns documents.
"""
