"""Quality-checked Bronze, Silver, Quarantine and Gold layers for e-commerce events, built on PySpark."""

__version__ = "0.1.0"
