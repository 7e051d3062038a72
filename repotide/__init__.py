"""Batch and streaming analytics on the event feed of a repository-hosting site."""

__version__ = "0.1.0"
