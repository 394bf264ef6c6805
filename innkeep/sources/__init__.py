"""Reading and writing tables: the hostel schema, delimited text files,
snapshots, exports and physical layouts."""
