"""DataFrame -> DataFrame building blocks of the monitoring jobs."""
