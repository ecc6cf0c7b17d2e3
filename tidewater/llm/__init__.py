"""Preparation of language-model training data: classification, deduplication, decontamination,
search, sharding and token counting over tables of documents and embeddings."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with their code, so executors needn't have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
