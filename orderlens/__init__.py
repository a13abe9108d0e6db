"""orderlens: cleaning, profiling and reporting of supply-chain order lines on Spark.

Every job is a function of DataFrames built from Spark built-ins, so Catalyst plans it and
the work spreads over the cluster. See the README for the list of jobs.
"""

__version__ = "0.1.0"
