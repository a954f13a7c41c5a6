"""Streaming updates to the warehouse and dashboard as transactions and customer changes arrive."""
