"""Whole runs composed from the operators, with resumable, all-or-nothing publishing."""
