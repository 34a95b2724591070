"""Named jobs over the input tables.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` where
``data_dir`` is the folder holding the Parquet tables.  Jobs that persist
results write below the shared folder of :mod:`bayesrisk.workspace`.
"""
