"""Test suite for tripsieve."""
