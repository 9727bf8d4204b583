"""Preparing text for language-model training: cleaning, de-duplication, scoring, mixing, packing.

Each module holds one operator (a function from DataFrames to DataFrames with its parameters)
and the job that applies it to a whole table.  ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, which then need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
