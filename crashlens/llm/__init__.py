"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs``
applies them to a folder of tables.  Where a module works on Arrow batches,
``words`` finds and hashes the words of a whole batch at once.
"""
