"""Readers for raw inputs, stored stage outputs, manifests and the run ledger."""
