"""Readers for typed tables, incoming feed files and the bank's database."""
