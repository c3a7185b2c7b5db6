"""Column expressions for shop data. All of them run natively in the JVM."""
