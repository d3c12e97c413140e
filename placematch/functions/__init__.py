"""Column expressions. All of them run inside the JVM; none calls Python per row."""
