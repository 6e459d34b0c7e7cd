"""Tests for the corpus operators. All texts, credentials and archives in them are synthetic."""
