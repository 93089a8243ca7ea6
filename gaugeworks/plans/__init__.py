"""End-to-end jobs that plan requests, fetch and load the feeds, and publish the dashboard tables.

Each job takes a SparkSession and the input directory and returns its result. Jobs that write
output also take ``output_dir``, the warehouse root.
"""
