"""Schema definitions and the tables that jobs read and write."""
