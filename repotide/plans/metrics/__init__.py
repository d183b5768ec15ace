"""The seventeen per-period activity metrics and the report built from them."""
