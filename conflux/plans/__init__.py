"""Jobs: each reads the landed tables under a data folder and returns one result.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
folders, composes operators into one plan, runs its sinks, and returns a
DataFrame. Parameters keep the defaults documented on each job.
"""
