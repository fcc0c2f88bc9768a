"""Readers for the retail tables, partner report files and databases."""
