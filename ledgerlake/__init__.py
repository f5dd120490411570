"""ledgerlake: quality-checked transaction analytics on Spark.

Raw transaction records (landed CSV or ZIP objects, or a table of their text
fields) are typed, flagged for quality and de-duplicated into a Silver table;
a quality report gates publication of Gold tables. Every step is a
``DataFrame -> DataFrame`` function that runs on the caller's SparkSession.
"""

__version__ = "0.1.0"
