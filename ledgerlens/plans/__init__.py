"""Jobs that chain the operators: the cleaning and fraud jobs, warehouse loads,
incremental refresh, and one function per report over a folder of landed tables."""
