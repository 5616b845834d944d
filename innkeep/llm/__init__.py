"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (or conversations),
with a job function of ``(spark, folder)`` that applies it to a whole stored
table.  Nothing else in the library depends on this subpackage.
"""
