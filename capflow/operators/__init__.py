"""DataFrame -> DataFrame operators: normalisation, merges, telemetry, BI model, manifest exploration."""
