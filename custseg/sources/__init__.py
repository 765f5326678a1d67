"""Readers and writers: tables, landing-folder exports, snapshots, models."""
