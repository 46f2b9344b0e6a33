"""ehrflow: patient-record analytics on Spark.

The package turns raw electronic health record extracts into cohort
statistics, labelled feature vectors, mortality models, rule-based
phenotypes, patient clusterings and patient-similarity rankings.  Every
operator is a function from DataFrames to DataFrames; the ``plans``
package wires them into jobs that take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside Spark tasks (Pandas UDF
# kernels) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
