"""Column-level helpers: time arithmetic, numeric conversion and signal labels."""
