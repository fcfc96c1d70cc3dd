"""Writers: catalog tables, path tables, partition-level replacement and schema changes."""
