"""Ready-made jobs: each reads a folder of tables and returns a DataFrame.

Every job takes ``(spark, folder, **parameters)``; ``folder`` holds one
``<table>.parquet`` per input table.
"""
