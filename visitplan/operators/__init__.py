"""DataFrame transformations that prepare, schedule, score and audit offers."""
