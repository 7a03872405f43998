"""Column functions. All are native Spark expressions except the HTML parsing and Unicode normalization UDFs."""
