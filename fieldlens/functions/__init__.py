"""Column expressions built only from Spark built-in functions. None triggers a Spark job."""
