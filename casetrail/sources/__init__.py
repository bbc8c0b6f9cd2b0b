"""Reading and writing: tables, CSV files, JDBC month slices, snapshots."""
