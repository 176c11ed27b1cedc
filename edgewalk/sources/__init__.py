"""Input and output for edge-list text files, source arguments and Parquet tables."""
