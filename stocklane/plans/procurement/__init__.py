"""Procurement analytics: backlog, payables, supplier performance, penalties and sourcing."""
