"""basketry: order analytics on Spark.

Loads order extracts (one CSV row per order, line items as a JSON array) into
an audited raw table, cleans and models them as a star schema, checks data
quality, and answers metric questions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
