"""Data jobs over the project's tables. Each job that reads the table folder takes ``(spark, data_dir)``;
jobs that take prepared files take their paths."""
