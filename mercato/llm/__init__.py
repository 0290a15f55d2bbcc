"""Operators that turn a text corpus into training data: cleaning, deduplication,
fingerprints, mixing, packing, token files and web archives.

Nothing else in the library imports this subpackage.  Operators take and return
DataFrames; :mod:`mercato.llm.jobs` applies them to a folder of tables.
"""
