"""Column expressions shared by all jobs, composed from built-in Spark functions."""
