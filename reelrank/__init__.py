"""reelrank: a Spark-native movie recommendation analytics library.

Loads film catalogues, ratings and tags from landing files; computes popularity
statistics; trains and evaluates matrix-factorisation rating models; derives
per-user top-k recommendations and film-to-film neighbour lists; and re-scores
recommendations from a live stream of rating events.

Every job is a function from DataFrames to DataFrames built on the DataFrame
API, so Catalyst plans it and the work is partitioned across the cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions handed to pandas UDFs are shipped with the task by value, so Python
# workers run them without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
