"""Models trained on eligibility, schedules and historical offers."""
