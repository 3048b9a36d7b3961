"""Column expressions, and the NumPy routines that tasks apply to one block of rows."""
