"""The title catalog and its JSON stream of production change events."""

__all__ = []
