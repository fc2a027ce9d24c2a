"""skyfare: airfare price history analytics on Spark.

The library turns a watch list of routes and dates into search requests,
normalizes the nested JSON offers that come back, keeps a small fare
warehouse (routes, search configs, fare snapshots and a run log) and
answers the reports and alerts built on it.  Every operator is a function
from DataFrames to a DataFrame; the jobs in ``skyfare.plans`` read a
warehouse folder and compose them.
"""

import sys

from pyspark import cloudpickle

# The few operators that run Python on executors (delivery, fetching, run
# status) are shipped with their code, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
