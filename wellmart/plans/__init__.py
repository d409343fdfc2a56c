"""Named queries over the survey exports and the star, and the full refresh job."""
