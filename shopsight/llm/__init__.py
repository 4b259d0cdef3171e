"""Operators that clean, deduplicate, score and tokenize text corpora.

They read ``documents`` (doc_id, text and any further columns), ``labels``,
``benchmark`` and ``pages`` as ``<source_dir>/<name>.parquet``.  Nothing else
in the library depends on this package.
"""
