"""Reports for investigators and risk managers, built on the warehouse and its alerts."""
