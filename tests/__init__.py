"""Tests for the indexloom package."""
