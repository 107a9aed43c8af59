"""Writers: CSV and JSON exports and versioned, atomically published outputs."""

__all__ = []
