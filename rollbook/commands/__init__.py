"""Path-based entry points. Each public function is also a subcommand of `python -m rollbook`.

`students` and `progress` are the paths of the two Parquet tables, and `output` is the folder for
a job's exports, audit reports and counts. A command returns any DataFrames the CLI should print.
"""
