"""Column and SQL expressions that use only Spark built-ins and run in the JVM."""
