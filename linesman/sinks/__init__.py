"""Writers for target tables, the issue log and published views."""
