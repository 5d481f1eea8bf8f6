"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

These jobs accept arbitrarily late data, so none uses a watermark. State is kept in Spark's state store on the
executors' disks, and each micro-batch looks up only the keys it affects.
"""
