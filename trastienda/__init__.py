"""Apache Spark back-office data jobs for a multi-channel retailer.

Each business area is a package of DataFrame transformations and jobs. A job takes a SparkSession and
the directory containing the raw source tables, and returns a DataFrame.
"""
