"""Column expressions shared by the jobs: exact means, guarded ratios, display formats."""
