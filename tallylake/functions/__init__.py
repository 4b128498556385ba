"""Column expressions using only Spark built-ins. All are ANSI-safe and time zone independent."""
