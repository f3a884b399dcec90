"""Preparing documents for language-model training, as Spark jobs.

Filters, duplicate detection, scoring, mixing and packing of a ``documents``
table (``doc_id, text, lang, source, n_chars``), and neighbour search over an
``embeddings`` table.  Each module holds one operator with a general
interface; :mod:`bytemeter.llm.jobs` applies each to a folder of tables.
"""
