"""Query plans built from the operators; each returns a lazy DataFrame."""
