"""innkeep: load, clean, check, change, audit and report on a hostel booking
database with PySpark.

Every job is a plain function from DataFrames (or a folder of Parquet tables)
to DataFrames, so Catalyst plans the whole job and nothing is collected to the
driver.  See README.md for the layout of the package.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
