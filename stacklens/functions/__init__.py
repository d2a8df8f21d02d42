"""Column expressions: HTML evidence, keys and outcomes."""

from stacklens.functions import html, keys

__all__ = ["html", "keys"]
