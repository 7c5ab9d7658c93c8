"""Building blocks of a language-model training corpus: scoring, filtering, deduplication, mixing, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
needed, ``lang`` or ``source``) and names its columns through arguments. The
runnable jobs of ``(spark, source_folder)`` are in :mod:`dimloom.llm.jobs`.
"""
