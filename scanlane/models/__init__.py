"""Small statistical models that are fitted and applied with Spark."""
