"""General DataFrame operators that Spark lacks, written so that no hot key ends up in a single task."""
