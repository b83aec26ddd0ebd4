"""Tests for the corpus operators against Python reference implementations and held-out labels."""
