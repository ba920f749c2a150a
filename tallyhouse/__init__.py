"""Product and retail analytics on Spark: marts, assortment, experiments and unit economics."""

__version__ = "0.1.0"
