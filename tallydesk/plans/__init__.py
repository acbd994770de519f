"""Reports and jobs, organised into one package per domain.

Each module has two layers. Transforms take DataFrames and plain values, and never read the system clock.
Queries have the signature ``(spark, data_dir, settings)``: they read the input tables, call the
transforms, persist any required output and return the result.
"""
