"""Readers of landed line tables and raw landed text, and the permissive parser."""
