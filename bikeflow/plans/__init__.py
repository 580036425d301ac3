"""Jobs: each reads the input tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
``<table>.parquet`` inputs, and returns a lazy DataFrame (or, for jobs that
publish tables, the DataFrame read back from what they wrote).
"""
