"""Job plans: the runnable jobs over a folder of captured tables, and shared planning helpers."""
