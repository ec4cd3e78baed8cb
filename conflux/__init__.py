"""conflux: Spark jobs that turn landed API replies, crawled pages, model replies,
code corpora, ad hierarchies and clickstreams into clean, conformed tables.

Every operator is a plain function from DataFrames to a DataFrame, so jobs are
composed with ``DataFrame.transform`` and Catalyst sees one plan per job.
"""

__version__ = "0.1.0"
