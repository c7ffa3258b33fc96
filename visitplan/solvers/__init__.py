"""Load-aware schedulers that solve on per-customer counts, then assign days to products."""
