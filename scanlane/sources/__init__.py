"""Reading and writing tables on any Hadoop-compatible file system."""
