"""Jobs that maintain persisted tables: full builds, incremental runs, snapshots and raw table maintenance."""
