"""Operators that prepare training text for language models.

Each module holds one operator.  Its general function takes a DataFrame with
the columns ``doc_id`` and ``text`` (more columns do no harm); its last
function takes ``(spark, folder)`` and applies it to the folder's whole
``documents`` table.
"""
