"""DataFrame -> DataFrame operators of the preparation, training, scoring and reporting jobs."""
