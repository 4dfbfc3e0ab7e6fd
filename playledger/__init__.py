"""Video-engagement analytics on Spark, from the stats service to the warehouse and its reports."""

__version__ = "0.1.0"
