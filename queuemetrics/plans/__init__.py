"""Jobs and reports built from the operators, and the catalog of named queries."""
