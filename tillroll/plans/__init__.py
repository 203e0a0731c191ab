"""End-to-end jobs, loads, SQL table functions and reference SQL."""
