"""The movie jobs, composed from operators; each job takes ``(spark, data_dir)``."""
