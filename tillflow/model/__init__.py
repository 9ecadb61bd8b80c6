"""Declarative definitions of the shop's tables, constraints and business constants."""
