"""What every job needs around its DataFrames: a session, shared folders and concurrent actions."""
