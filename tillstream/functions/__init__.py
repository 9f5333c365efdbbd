"""Column expressions that run natively in the JVM and are independent of the session time zone."""
