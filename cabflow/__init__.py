"""cabflow: a Spark-native batch and streaming toolkit for taxi-trip data lakes.

The package lands raw monthly trip files, audits their codecs, profiles data
quality, cleans and deduplicates trips under configurable rule presets, adds
duration and calendar columns, publishes the processed layer as a partitioned
catalog table and answers demand and revenue questions over it.  Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

import sys

from pyspark import cloudpickle

# The few Python functions that run inside tasks (footer reads, grouped
# solvers) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
