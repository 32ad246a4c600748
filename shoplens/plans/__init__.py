"""Ready-made jobs: each reads a folder of the shop's tables and applies the
operators with the shop's standard parameters. Every job is a function of
``(spark, folder)`` returning a DataFrame."""
