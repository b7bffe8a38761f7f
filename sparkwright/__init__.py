"""sparkwright: warehouse, lake and stream data jobs expressed as Spark DataFrame plans.

Every job is a plain function from DataFrames (or a source folder) to a DataFrame, so
Catalyst plans the whole pipeline: filters reach the Parquet scan, joins pick their
strategy at runtime under AQE, and nothing is collected to the driver.
"""

__version__ = "0.1.0"
