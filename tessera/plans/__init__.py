"""End-to-end jobs. Each takes a SparkSession and the folder holding the input tables
(``<name>.parquet``) and returns a DataFrame; jobs that publish files write them under
a fresh run folder of the session's shared output folder (see ``tessera.session``)."""
