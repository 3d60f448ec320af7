"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface, and the function of
``(spark, tables_dir)`` that applies it to a whole table. ``words``, ``tokens``
and ``graph`` hold what several of them share.
"""
