"""Operators for preparing text corpora: language, quality, licences, copies, leaks, mixing and sharding.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the ``documents`` and ``conversations`` tables.
"""
