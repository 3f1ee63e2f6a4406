"""Plans: the staging, star-building, measure and quality jobs."""
