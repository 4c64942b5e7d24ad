-- uses: run_clearance_snapshot
SELECT * FROM run_clearance_snapshot
