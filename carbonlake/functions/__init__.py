"""Column expressions shared by the plans: JSON access, strict casts, lineage keys."""
