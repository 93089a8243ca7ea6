"""Reports over loaded readings.

Each report consists of a DataFrame transformation, which can be applied to warehouse tables, and
a job taking ``(spark, data_dir)`` that runs it on the input directory.
"""
