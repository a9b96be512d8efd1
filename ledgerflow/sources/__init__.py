"""Readers, writers and the lake of tables the jobs write."""
