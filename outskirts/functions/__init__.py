"""Row-level building blocks: SQL expressions and NumPy routines that run on executors."""
