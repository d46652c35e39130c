"""NumPy pixel routines that run inside executor tasks (never on the driver)."""
