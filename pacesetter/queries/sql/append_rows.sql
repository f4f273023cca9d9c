SELECT * FROM return_snapshots
