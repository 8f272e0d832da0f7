"""clickpath: purchase and mobile-app clickstream data on Spark.

The library generates linked purchase and clickstream tables, cleans raw
clickstream deliveries, rebuilds app sessions, attributes purchases to
marketing campaigns and channels, and publishes or re-chunks CSV files.
Everything is expressed as DataFrame plans so Catalyst and AQE choose the
physical strategy; see README.md for the job list.
"""

__all__ = ["schemas", "runtime"]
