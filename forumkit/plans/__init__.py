"""Named jobs over a folder of export tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the export tables as
``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs whose output is a stored
artefact (a written table, text report, ordered files, bucketed layout) write it to a fresh
folder under the session's shared folder and return the DataFrame read back from it.  The
``*_SQL`` constants beside the jobs state the same results in plain SQL over views named after
the tables; the tests compare the two.
"""
