"""Analyses as DataFrame -> DataFrame plans."""
