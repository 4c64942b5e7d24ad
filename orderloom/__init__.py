"""Fulfilment reporting, chat flattening and margin scoring for an online shop, on PySpark."""

__version__ = "0.1.0"
