"""teamload: workforce and project-capacity analytics on Apache Spark.

``sources`` reads and versions the tables, ``functions`` holds Column
expressions, ``operators`` turns DataFrames into DataFrames, ``plans`` runs
jobs over a tables folder and ``streaming`` applies the change-request
stream. ``python -m teamload <job> <tables_dir>`` runs a job.
"""
