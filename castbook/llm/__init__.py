"""Preparing text corpora for language-model training: deduplication,
filtering, fingerprints, scoring, packing and archives, each as a Spark job."""

import sys

from pyspark import cloudpickle

# The functions that run in tasks travel with the job, so executors need this
# package's dependencies but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
