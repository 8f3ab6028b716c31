"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where it says so,
``lang`` and ``source``), reads whole texts and returns rows keyed by ``doc_id``. Columns it
does not name are ignored and never clash with its own. ``salescope.llm.jobs`` applies each
operator to a stored ``documents`` table. Nothing outside this package imports it.
"""
