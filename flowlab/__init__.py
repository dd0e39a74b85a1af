"""flowlab: network-flow analytics and classifier experiments on Spark.

The library takes labelled network-flow records from raw capture text to
evaluated classifiers: it loads, profiles, cleans and exports flow tables,
screens and engineers features, trains and tunes MLlib classifiers, trains
small neural networks as Spark jobs, and scores and compares runs.  Every
job is a DataFrame function; results are DataFrames.
"""

__version__ = "0.1.0"
