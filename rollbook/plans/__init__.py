"""Named queries over a warehouse directory containing one `<table>.parquet` per table.

Every query is a function of `(spark, data_dir)`. The warehouse is read-only: jobs that write
output use a new directory under `spark.checkpoint.dir`. The `*_sql` modules define equivalent
queries in DuckDB SQL, and the tests compare the results.
"""
