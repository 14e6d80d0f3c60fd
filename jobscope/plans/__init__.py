"""End-to-end jobs. Each takes a session and the folder holding the input
tables, reads what it needs and returns the result as a DataFrame."""
