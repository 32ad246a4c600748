"""Reusable column expressions shared by the operators."""
