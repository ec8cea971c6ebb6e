"""Column expressions shared by the operators (JSON checks, arithmetic, order buckets)."""
