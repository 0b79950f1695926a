"""Training-corpus operators: filtering, de-duplication, extraction, scanning, tokenising and scoring of text."""
