"""Column expressions for text, numbers, dates and CSV. All of them run inside the JVM."""
