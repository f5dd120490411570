"""Jobs that write tables, and runnable queries over a folder of tables."""
