"""DataFrame -> DataFrame building blocks used by the cleaning jobs."""
