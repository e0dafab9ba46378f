"""Single-machine reference implementations used to verify the Spark jobs."""
