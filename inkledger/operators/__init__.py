"""Skew-tolerant DataFrame operators used by the jobs. Each stays distributed when one key holds most of the rows."""
