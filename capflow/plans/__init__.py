"""Jobs: operators wired to inputs and to tables on storage."""
