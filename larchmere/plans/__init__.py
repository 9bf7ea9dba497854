"""End-to-end jobs. Each reads its inputs, runs one plan and returns a
DataFrame; jobs that store results write them first and return the store as
read back. Functions taking ``(spark, root)`` read the Parquet tables of the
dataset folder ``root``."""
