"""Tests for the rosterhouse library."""
