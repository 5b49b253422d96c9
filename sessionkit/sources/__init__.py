"""Readers for the tables and landing files the jobs consume."""
