"""Readers: the table folder, the history export, saved API responses and the message log."""
