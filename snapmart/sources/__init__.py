"""Readers and writers for the loan system exports and the lake layers."""
