"""Query plans over the football tables, built from the generic operators."""
