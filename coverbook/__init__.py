"""Coverbook: build history, a validated book and loss reports from nightly insurance feeds."""

__version__ = "0.1.0"
