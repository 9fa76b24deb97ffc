"""clickflow: click-stream and text analytics on Spark tables and streams.

Operators are plain functions from DataFrame to DataFrame that compose with
``DataFrame.transform``.  Jobs in :mod:`clickflow.plans` bind them to tables
on disk; :mod:`clickflow.streaming` holds the continuous forms.
"""

import sys

__version__ = "0.1.0"

# The pandas-backed operators send Python functions to the executors.  Pickling
# this package's functions by value means executors need pandas and pyarrow,
# but not an installed copy of clickflow.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
