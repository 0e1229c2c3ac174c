"""Readers and writers, with an explicit schema for every dataset."""
