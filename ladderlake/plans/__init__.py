"""Multi-step plans: the warehouse store, incremental loads, exports and ad-hoc SQL."""
