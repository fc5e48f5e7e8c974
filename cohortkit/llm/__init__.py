"""Training-data jobs: filtering, de-duplication, privacy, mixing, tokenising and sharding.

Operators take DataFrames and column names; :mod:`cohortkit.llm.jobs` applies them to the
corpus tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the helpers they call, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
