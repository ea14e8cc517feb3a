"""Jobs: each reads a folder of tables and returns the DataFrame of one result."""
