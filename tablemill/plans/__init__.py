"""Jobs grouped by domain. Each job takes a SparkSession and a data directory and returns its result."""
