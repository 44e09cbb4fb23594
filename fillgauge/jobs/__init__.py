"""Batch jobs that write to the warehouse. All are idempotent and safe to rerun after a partial failure.

Entry points take a Spark session and an input data directory, and return the data they stored. If no warehouse is
given, they use a scratch warehouse that lasts for the lifetime of the Spark application, which allows dry runs.
"""
