"""Jobs: each takes a SparkSession and the folder of a data set and returns a DataFrame."""
