"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
…) or web pages (``page_id``, ``url``, ``html``), and a function of
``(spark, folder)`` that runs it over the whole table in that folder.
Intermediate tables go to the shared checkpoint folder, so a lost executor
costs only the tasks it was running.
"""
