"""Jobs that read the input tables from a folder and run the operators end to end.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the Parquet tables
(``log_messages.parquet`` and so on) and returns the result DataFrame.
"""
