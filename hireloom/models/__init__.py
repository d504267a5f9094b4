"""Data mining, matching and statistical models for job postings and their skills."""
