"""PySpark jobs for text, film, streaming, search, graph and training-corpus analytics."""

__version__ = "0.2.0"
