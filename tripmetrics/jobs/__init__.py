"""Jobs that modify a store: loads, merges, repairs, summary refreshes and their logs."""
