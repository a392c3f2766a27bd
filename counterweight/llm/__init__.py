"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the ``doc_id`` and ``text`` columns. Other columns may have any name: operators that return a
report ignore them, and operators that return documents pass them through unchanged.
"""
