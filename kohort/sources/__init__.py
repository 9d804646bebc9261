"""Reading, staging and writing the study's tables."""
