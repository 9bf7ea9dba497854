"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: benchmark decontamination,
near duplicates, chat formatting, token counts, toxicity, repeated passages,
URL filters, license scans, document fingerprints and sequence packing.
``jobs`` runs them on Parquet tables.

Task functions travel to executors by value, so executors need the Python
libraries used here but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
