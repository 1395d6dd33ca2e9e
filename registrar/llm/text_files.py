"""Small local files that the driver reads once and sends to the workers."""

from __future__ import annotations

from pathlib import Path


def read_text(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def read_bytes(path: str) -> bytes:
    return Path(path).read_bytes()
