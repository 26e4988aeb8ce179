"""Operators that prepare text corpora for training language models.

Tokenising and binary output, duplicate removal, language identification,
packing, chat formatting, vector search, sharding and web archives.  Each
operator takes DataFrames and returns DataFrames; paths to vocabulary files
are arguments.
"""
