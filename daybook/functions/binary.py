"""Binary payloads."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_base64(content, mime: str | None = None) -> Column:
    """Unbroken base64 text of bytes, or a ``data:`` URI when ``mime`` is given."""
    text = F.translate(F.base64(_col(content)), "\r\n", "")
    if mime:
        return F.concat(F.lit(f"data:{mime};base64,"), text)
    return text
