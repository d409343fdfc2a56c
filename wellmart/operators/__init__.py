"""Table-level jobs: conformed recode, dimensions, key lookups, fact assembly, star join, checks and audits."""
