"""Tests for the wayfeed library."""
