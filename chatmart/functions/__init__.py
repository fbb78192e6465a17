"""Column expressions for times, dates and text. They take column names or SQL and run in the JVM."""
