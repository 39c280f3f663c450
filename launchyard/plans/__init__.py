"""Jobs that modify the warehouse: loads, merges, deletes, layout and views."""
