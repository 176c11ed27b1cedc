"""End-to-end jobs that read files or tables, run operators, and report and write the results."""
