"""The jobs: each function takes a SparkSession and the folder of landed tables and returns the
job's result as a DataFrame."""
