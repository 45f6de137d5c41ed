"""Writers for the table store, relational databases and file exports."""
