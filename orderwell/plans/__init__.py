"""Jobs composed from the operators, the warehouse they write to, and named queries."""
