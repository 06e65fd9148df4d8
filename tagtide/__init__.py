"""Tag trend analytics for question-and-answer sites, on Apache Spark."""

__version__ = "0.2.0"
