"""Column expressions shared by the reports. They use only built-in Spark functions, no UDFs."""
