"""Column expressions shared by the operators: rules, tiers, time, JSON and draws."""
