"""Continuous and incremental maintenance of the switch tables from the message stream."""
