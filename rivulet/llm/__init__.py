"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents, pages or messages;
:mod:`rivulet.llm.queries` applies them to a folder of tables.
"""
