SELECT *, bool_or(drifted) OVER (PARTITION BY window_start) AS window_drifted FROM $drift_checks
