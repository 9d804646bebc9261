"""DataFrame-to-DataFrame operators of the cohort study."""
