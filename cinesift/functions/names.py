"""Column-name quoting.

Raw keys and pivot names contain spaces, dots and parentheses (``Box office``,
``rating_0.5``, ``Writer(s)``); a dotted name unquoted would be read as a struct
field, so every name built from data goes through :func:`quote`.
"""

from __future__ import annotations


def quote(name: str) -> str:
    """A backtick-quoted column reference for any name."""
    return "`" + name.replace("`", "``") + "`"
