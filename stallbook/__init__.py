"""Load, label and analyse a merchant's sales and purchases with Spark."""

__version__ = "0.1.0"
