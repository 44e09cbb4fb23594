"""Prepare text corpora for training language models: extract, filter, deduplicate, score and pack.

Each module implements one DataFrame operator, and ``queries`` applies them to a directory of tables. Nothing outside
this subpackage depends on it.
"""

from pyspark import cloudpickle

import fillgauge

# Pickle the package by value so it ships with each task and only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(fillgauge)
