"""Column expressions shared by the operators. All of them compile to Spark built-ins."""
