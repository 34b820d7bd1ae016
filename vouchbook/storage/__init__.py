"""Storage for published and intermediate results on any file system that Spark supports."""
