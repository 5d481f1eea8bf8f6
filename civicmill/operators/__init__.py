"""Corpus-independent table operators. Each takes and returns DataFrames."""
