"""Readers and writers for cohort tables."""
