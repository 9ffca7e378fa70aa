"""Column expressions for row-level text processing that run inside the JVM."""
