"""Jobs: compositions of operators into the queries and pipelines users run."""
