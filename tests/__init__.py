"""Tests for the spendcast library."""
