"""Brute-force reference implementations of the document jobs, using plain loops and no code from the library.

Each function is named after a job, takes a data folder and returns rows as dicts.
"""
