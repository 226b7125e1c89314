"""Column builders. All of them return native Spark expressions."""
