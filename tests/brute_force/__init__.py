"""Single-machine reference implementations used to verify Spark jobs that can't be expressed in SQL."""
