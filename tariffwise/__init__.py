"""tariffwise: what households paid competitive electricity suppliers compared with the
regulated default rate, computed with Spark DataFrames."""

__version__ = "0.1.0"
