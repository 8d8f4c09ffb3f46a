"""censuskit: Spark-native cleaning, feature encoding and income modelling for
person records of a household income survey.

Every operator takes and returns Spark DataFrames (or fitted ``pyspark.ml``
models); the heavy lifting stays inside Spark SQL and MLlib so that the same
code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
