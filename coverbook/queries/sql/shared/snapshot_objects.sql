objects AS (SELECT * FROM endorsement_snapshots)
