"""DataFrame -> DataFrame steps shared by the batch and streaming jobs."""
