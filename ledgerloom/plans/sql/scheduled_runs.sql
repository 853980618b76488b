-- Runs 1 to 3 are those of the incremental jobs, and 4 to 6 those of the snapshots.
SELECT run, loaded_until::TIMESTAMPTZ AS loaded_until
FROM (
    VALUES
        (1, '2026-03-01 21:00:00Z'), (2, '2026-03-15 21:00:00Z'), (3, 'infinity'),
        (4, '2026-03-01 21:30:00Z'), (5, '2026-03-15 21:30:00Z'), (6, 'infinity')
) AS runs (run, loaded_until)
