"""Column expressions for flags, CSV fields, measures and timestamps. All of them run in the JVM."""
