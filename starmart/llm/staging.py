"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from starmart.sources.store import staged

__all__ = ["staged"]
