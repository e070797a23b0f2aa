"""Schema-agnostic DataFrame operators: deduplication, rules, integrity, profiling."""
