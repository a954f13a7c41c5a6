"""General-purpose DataFrame operators that Spark lacks, robust to data skew and task retries."""
