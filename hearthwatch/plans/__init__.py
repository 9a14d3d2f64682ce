"""Query plans: cleaning, star schema, reports, estimates and warehouse jobs."""
