"""Column expressions shared by the operators: statuses, wall-clock time, exact rounding, CSV fields."""
