"""Read-only analyses.

Each analysis provides a DataFrame transformation and an entry point that takes a SparkSession and the input data
directory. The ``sql`` directory contains equivalent plain SQL queries; see ``fillgauge.crosscheck``.
"""
