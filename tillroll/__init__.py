"""Customer segmentation and revenue marts from retail invoice lines, built with PySpark."""

__version__ = "0.1.0"
