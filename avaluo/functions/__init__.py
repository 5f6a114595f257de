"""Column expressions built from Spark functions; none of them triggers a job."""
