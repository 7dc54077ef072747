"""The jobs. Each module holds DataFrame-to-DataFrame functions, a runner per
job taking ``(spark, root)`` where ``root`` is the folder holding the tables,
and DuckDB SQL that states the same result for testing."""
