"""Data profiling and quality models for wine laboratory readings."""
