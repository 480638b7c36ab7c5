"""sensorlake: sensor-telemetry processing on Spark DataFrames.

Stations sample five sensors; each sample becomes a JSON message on one topic
per sensor.  The package turns those messages into typed readings, archives
them in hour folders, keeps audit logs and warehouse tables, feeds a search
index, and answers "what did this sensor report on this date in this shift?".

Everything is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so the same code runs on a laptop and on a large cluster, and
most of it runs unchanged on streaming DataFrames.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so a cluster needs no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
