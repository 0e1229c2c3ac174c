"""File-to-file jobs. Every public function is exposed as a subcommand of ``python -m millrace``.

Each job takes a SparkSession and paths and returns a summary report. Jobs never overwrite or delete data:
output is written to new directories, and invalid input is quarantined in ``<output>-rejected``.

``track_`` jobs incrementally update a stored table. If ``export`` is set, they also export it as plain Parquet.
"""
