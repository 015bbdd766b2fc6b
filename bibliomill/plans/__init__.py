"""End-to-end batch jobs. Each takes paths, writes its results and can be rerun after an interruption."""
