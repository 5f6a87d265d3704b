"""Operators for preparing text corpora: scoring, deduplication, fingerprints,
sharding, mixing, chat formatting, page extraction, tokenization and archive
fixity.

Each module takes and returns DataFrames; :mod:`marketlake.llm.jobs` applies
the operators to the tables of a data folder.  Nothing outside this package
imports it.
"""
