"""Column expression helpers. All take column names and run in the JVM, without Python UDFs."""
