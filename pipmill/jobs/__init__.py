"""End-to-end jobs that load the tester's files into result tables. All jobs are safe to rerun."""
