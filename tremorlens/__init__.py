"""tremorlens: seismic early-warning analytics on Spark.

Accelerometer samples are reduced to a peak acceleration per device and
second, a rolling minimum over the last four peaks flags sustained shaking,
and each device's first warning becomes a located alert addressed to every
subscriber. Every stage is a ``DataFrame -> DataFrame`` function shared by
batch jobs (``tremorlens.plans``) and Structured Streaming jobs
(``tremorlens.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive the package's functions (Arrow UDFs, stateful
# processors) by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
