"""reviewstar: product-review analytics on Apache Spark.

The package ingests gzipped newline-delimited dumps of product reviews and
product metadata, stages and deduplicates them, builds a small star schema
(review fact, category dimension, product-category bridge, product
dimension, related-product edges) and answers reporting questions over it,
such as the best-rated categories of every month and the products most often
bought after viewing a product.

Every transform is a function from DataFrames to a DataFrame that triggers no
action; the ``queries`` module wires them to table folders, and ``pipeline``
runs ingest, build and export as one refresh.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
