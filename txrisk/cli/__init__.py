"""Command-line interface. Each command is a function whose keyword arguments define its options."""
