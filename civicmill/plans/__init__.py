"""Batch jobs, with one package per domain.

In each package, ``jobs`` contains the entry points: ``job(spark, data, ...)`` reads the inputs, writes
the job's outputs, and returns its result DataFrame. The other modules implement the logic as
DataFrame transformations.
"""
