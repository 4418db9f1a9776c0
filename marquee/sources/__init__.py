"""Readers and schemas for catalogue tables and delivered text."""
