"""Reading the raw logs and writing job outputs."""
