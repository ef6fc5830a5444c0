"""Sources and sinks: message feeds, snapshots, table directories, the staging log and the warehouse."""
