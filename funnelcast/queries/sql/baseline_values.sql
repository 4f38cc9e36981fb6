SELECT feature, value FROM (UNPIVOT drift_baseline ON COLUMNS(*) INTO NAME feature VALUE value)
WHERE isfinite(value)
