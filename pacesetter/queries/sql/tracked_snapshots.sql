SELECT * FROM return_snapshots WHERE ticker IN (SELECT ticker FROM stamp_snapshot)
