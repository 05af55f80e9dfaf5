"""Column expressions. They take column names, run inside the JVM and start no jobs."""
